SELECT source, id, job_name, job_run_id, lane, status, started_at, finished_at, error_message,
       processed_users, processed_lessons, processed_attempts, model_version
FROM (
    SELECT 'legacy' AS source, *, TIMESTAMPTZ '2025-05-01 00:00:00+00' AS started_at
    FROM job_runs_legacy
    UNION ALL BY NAME
    SELECT 'current' AS source, * FROM job_runs
)
