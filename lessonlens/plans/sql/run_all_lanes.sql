WITH marks AS (
    SELECT job_name, last_processed_at AS mark
    FROM (VALUES ('synonym_ai_phase1'), ('spelling_ai_phase1'), ('math_ai_phase1')) jobs(job_name)
    LEFT JOIN job_checkpoints USING (job_name)
), taken AS (
    SELECT * FROM lane_logs JOIN marks USING (job_name) WHERE mark IS NULL OR ts > mark
), submitted AS (
    SELECT job_name, user_id, course_id, lesson_id, item FROM taken WHERE lane <> 'synonym'
    UNION
    SELECT job_name, user_id, course_id, lesson_id, word_id::VARCHAR
    FROM taken JOIN words ON lower(item) = lower(headword) WHERE lane = 'synonym'
)
-- The random job_run_id is left out.
SELECT m.job_name, 'SUCCESS' AS status,
       count(t.lane) AS attempts_taken,
       count(DISTINCT user_id) AS users_taken,
       count(DISTINCT lesson_id) AS lessons_taken,
       (SELECT count(*) FROM submitted s WHERE s.job_name = m.job_name) AS rows_submitted,
       m.mark AS mark_before, TIMESTAMPTZ '2025-05-01 00:00:00+00' AS mark_after,
       'phase1-v1' AS model_version
FROM marks m LEFT JOIN taken t ON m.job_name = t.job_name
GROUP BY m.job_name, m.mark
