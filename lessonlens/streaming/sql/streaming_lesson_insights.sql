WITH word_measures AS (
    SELECT user_id, course_id, lesson_id, word_id,
           count(*) FILTER (NOT is_correct) AS attempts_incorrect,
           count(*) FILTER (is_correct) / count(*) AS accuracy_rate
    FROM word_attempts GROUP BY ALL
), lists AS (
    SELECT user_id, course_id, lesson_id,
           list(word_id ORDER BY accuracy_rate, attempts_incorrect DESC, word_id)[1:5] AS word_ids
    FROM word_measures GROUP BY user_id, course_id, lesson_id
), lessons AS (
    SELECT user_id, course_id, lesson_id,
           count(*) AS attempts_total,
           count(*) FILTER (is_correct) / count(*) AS accuracy_rate,
           avg(response_ms) AS avg_response_ms,
           max(ts) AS last_attempt_at
    FROM synonym_attempts WHERE lesson_id IS NOT NULL GROUP BY ALL
)
SELECT s.*, coalesce(word_ids, [])::VARCHAR AS top_weak_word_ids
FROM lessons s
LEFT JOIN lists l ON s.user_id IS NOT DISTINCT FROM l.user_id
    AND s.course_id = l.course_id AND s.lesson_id = l.lesson_id
