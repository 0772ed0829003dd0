WITH runs AS (
    SELECT r.*, lane IN ('synonym_ai_phase1', 'spelling_ai_phase1', 'math_ai_phase1') AS is_lane,
           (SELECT max(e.finished_at) FROM job_runs e
            WHERE e.lane = r.lane AND e.status = 'SUCCESS' AND e.finished_at < r.started_at) AS mark
    FROM job_runs r
), work AS (
    SELECT r.id, count(a.lane) AS attempts_taken, count(DISTINCT user_id) AS users_taken,
           count(DISTINCT lesson_id) AS lessons_taken
    FROM runs r LEFT JOIN lane_logs a
        ON a.job_name = r.lane AND r.status = 'SUCCESS' AND a.received_at <= r.started_at
       AND (r.mark IS NULL OR a.ts > r.mark)
    WHERE is_lane
    GROUP BY r.id
)
SELECT id, lane AS job_name, job_run_id, status, started_at, finished_at, error_message,
       if(is_lane, mark, NULL) AS mark_before, processed_attempts AS attempts_recorded,
       attempts_taken, users_taken, lessons_taken
FROM runs LEFT JOIN work USING (id)
