WITH compared AS (
    SELECT r.id, r.lane, r.status, r.started_at, r.finished_at,
           bool_or(earlier.job_run_id = r.job_run_id) AS is_retry,
           bool_or(r.started_at < earlier.finished_at) AS is_overlapping
    FROM job_runs r
    LEFT JOIN job_runs earlier ON earlier.lane IS NOT DISTINCT FROM r.lane
        AND (earlier.started_at, earlier.id) < (r.started_at, r.id)
    GROUP BY ALL
)
SELECT lane, (started_at AT TIME ZONE 'UTC')::DATE AS run_date, count(*) AS runs,
       count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'STARTED') AS unfinished,
       avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS avg_seconds,
       count(*) FILTER (is_retry) AS retries,
       count(*) FILTER (is_overlapping) AS overlapping
FROM compared
GROUP BY ALL
