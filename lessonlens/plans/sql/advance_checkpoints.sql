WITH newest AS (
    SELECT job_name, max(ts) FILTER (ts <= TIMESTAMPTZ '2025-05-01 00:00:00+00') AS ts
    FROM (VALUES ('synonym_ai_phase1'), ('spelling_ai_phase1'), ('math_ai_phase1')) jobs(job_name)
    LEFT JOIN lane_logs USING (job_name)
    GROUP BY job_name
)
SELECT job_name, c.last_processed_at AS mark_before,
       greatest(c.last_processed_at, ts) AS last_processed_at
FROM job_checkpoints c FULL JOIN newest USING (job_name)
