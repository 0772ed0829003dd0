SELECT user_id, course_id, lesson_id,
       count(*) AS attempts_total,
       count(*) FILTER (NOT is_correct) AS attempts_incorrect,
       count(*) FILTER (is_correct) / count(*) AS accuracy_rate,
       avg(response_ms) AS avg_response_ms,
       max(ts) AS last_attempt_at,
       max(ts) FILTER (NOT is_correct) AS last_incorrect_at
FROM synonym_attempts
WHERE lesson_id IS NOT NULL
GROUP BY user_id, course_id, lesson_id
