SELECT user_id, lesson_id, question_id::VARCHAR AS headword,
       count(*) AS attempts_total,
       count(*) FILTER (NOT is_correct) AS attempts_incorrect,
       count(*) FILTER (is_correct) / count(*) AS accuracy_rate,
       avg(response_ms) AS avg_response_ms,
       max(ts) AS last_attempt_at,
       max(ts) FILTER (NOT is_correct) AS last_incorrect_at,
       0.3 + 0.4 * accuracy_rate AS weakness_score
FROM math_attempts
GROUP BY user_id, lesson_id, question_id
