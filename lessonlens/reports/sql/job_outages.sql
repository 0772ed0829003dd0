WITH runs AS (
    SELECT lane AS job_name, id, status, started_at,
           count(*) FILTER (status = 'SUCCESS') OVER in_order AS stretch,
           min(started_at) FILTER (status = 'SUCCESS')
               OVER (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovered_at
    FROM job_runs
    WHERE lane IN ('synonym_ai_phase1', 'spelling_ai_phase1', 'math_ai_phase1')
    WINDOW in_order AS (PARTITION BY lane ORDER BY started_at, id)
), outages AS (
    SELECT job_name, first(id ORDER BY started_at, id) AS first_run_id,
           min(started_at) AS began_at, recovered_at, count(*) AS runs
    FROM runs WHERE status <> 'SUCCESS' GROUP BY job_name, stretch, recovered_at
)
SELECT o.*, count(a.received_at) AS attempts_waiting, count(DISTINCT a.user_id) AS users_waiting
FROM outages o
LEFT JOIN lane_logs a ON a.job_name = o.job_name
    AND a.received_at >= began_at AND a.received_at < coalesce(recovered_at, 'infinity')
GROUP BY ALL
