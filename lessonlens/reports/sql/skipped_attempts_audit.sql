WITH good AS (
    SELECT * FROM job_runs WHERE status = 'SUCCESS' AND finished_at IS NOT NULL
), judged AS (
    SELECT job_name, received_at, reader.started_at AS read_at,
           CASE WHEN reader.started_at IS NULL THEN 'pending'
                WHEN marker.finished_at IS NULL OR ts > marker.finished_at THEN 'taken'
                ELSE 'skipped' END AS fate
    FROM lane_logs a
    ASOF LEFT JOIN good reader ON job_name = reader.lane AND received_at <= reader.started_at
    ASOF LEFT JOIN good marker ON job_name = marker.lane AND reader.started_at > marker.finished_at
)
SELECT job_name, (received_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
       count(*) FILTER (fate = 'taken') AS taken,
       count(*) FILTER (fate = 'skipped') AS skipped,
       count(*) FILTER (fate = 'pending') AS pending,
       avg(epoch_us(read_at) - epoch_us(received_at)) FILTER (fate = 'taken') / 1e6
           AS avg_wait_seconds
FROM judged
GROUP BY ALL
