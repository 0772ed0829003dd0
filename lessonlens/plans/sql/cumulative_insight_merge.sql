SELECT user_id, lesson_id, question_id::VARCHAR AS question_id,
       count(*) AS attempts_total,
       count(*) FILTER (NOT is_correct) AS attempts_incorrect,
       count(*) FILTER (is_correct) / count(*) AS accuracy_rate,
       avg(response_ms) AS avg_response_ms,
       max(ts) AS last_attempt_at,
       max(ts) FILTER (NOT is_correct) AS last_incorrect_at,
       0.3 + 0.4 * accuracy_rate AS weakness_score,
       CASE WHEN max(received_at) < TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 1
            WHEN max(received_at) < TIMESTAMPTZ '2025-04-01 00:00:00+00' THEN 2
            ELSE 3 END AS last_batch
FROM math_attempts
GROUP BY user_id, lesson_id, question_id
