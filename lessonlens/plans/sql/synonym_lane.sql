WITH runs(clock, mark) AS (
    VALUES (TIMESTAMPTZ '2025-04-01 00:00:00+00', NULL),
           (TIMESTAMPTZ '2025-05-01 00:00:00+00', TIMESTAMPTZ '2025-04-01 00:00:00+00')
), submitted AS (
    SELECT user_id, course_id, lesson_id, word_id,
           count(*) AS attempts_total,
           count(*) FILTER (NOT is_correct) AS attempts_incorrect,
           count(*) FILTER (is_correct) / count(*) AS accuracy_rate,
           avg(response_ms) AS avg_response_ms,
           max(ts) AS last_attempt_at,
           max(ts) FILTER (NOT is_correct) AS last_incorrect_at,
           0.3 + 0.4 * accuracy_rate AS weakness_score,
           clock AS evaluated_at, 'phase1-v1' AS model_version
    FROM word_attempts JOIN runs ON received_at <= clock AND (mark IS NULL OR ts > mark)
    GROUP BY user_id, course_id, lesson_id, word_id, clock
)
-- The random job_run_id is left out.
SELECT * REPLACE (first_value(course_id) OVER applied AS course_id)
FROM submitted
WINDOW applied AS (
    PARTITION BY user_id, lesson_id, word_id
    ORDER BY evaluated_at, last_attempt_at DESC NULLS FIRST, submitted.course_id
)
QUALIFY lead(evaluated_at) OVER applied IS NULL
