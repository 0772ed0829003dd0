SELECT lane, user_id, course_id, lesson_id, item, is_correct, response_ms, ts
FROM lane_logs LEFT JOIN job_checkpoints USING (job_name)
WHERE last_processed_at IS NULL OR ts > last_processed_at
