WITH dated AS (
    SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS valid_from
    FROM synonym_attempts WHERE lesson_id IS NOT NULL
), versions AS (
    SELECT DISTINCT user_id, course_id, lesson_id, valid_from,
           count(*) OVER so_far AS attempts_total,
           count(*) FILTER (NOT is_correct) OVER so_far AS attempts_incorrect,
           count(*) FILTER (is_correct) OVER so_far / count(*) OVER so_far AS accuracy_rate,
           avg(response_ms) OVER so_far AS avg_response_ms
    FROM dated
    WINDOW so_far AS (PARTITION BY user_id, course_id, lesson_id ORDER BY valid_from)
)
SELECT user_id, course_id, lesson_id, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id, course_id, lesson_id ORDER BY valid_from)
           AS valid_to,
       attempts_total, attempts_incorrect, accuracy_rate, avg_response_ms
FROM versions
