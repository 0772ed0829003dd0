WITH runs(clock, mark) AS (
    VALUES (TIMESTAMPTZ '2025-04-01 00:00:00+00', NULL),
           (TIMESTAMPTZ '2025-05-01 00:00:00+00', TIMESTAMPTZ '2025-04-01 00:00:00+00')
)
SELECT user_id, lesson_id, question_id::VARCHAR AS question_id,
       count(*) AS attempts_total,
       count(*) FILTER (NOT is_correct) AS attempts_incorrect,
       count(*) FILTER (is_correct) / count(*) AS accuracy_rate,
       avg(response_ms) AS avg_response_ms,
       max(ts) AS last_attempt_at,
       max(ts) FILTER (NOT is_correct) AS last_incorrect_at,
       0.3 + 0.4 * accuracy_rate AS weakness_score,
       clock AS evaluated_at, 'phase1-v1' AS model_version
FROM math_attempts JOIN runs ON received_at <= clock AND (mark IS NULL OR ts > mark)
GROUP BY user_id, lesson_id, question_id, clock
QUALIFY clock = max(clock) OVER (PARTITION BY user_id, lesson_id, question_id)
