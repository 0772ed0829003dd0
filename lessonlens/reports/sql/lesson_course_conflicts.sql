WITH courses AS (
    SELECT user_id, lesson_id, course_id, count(*) AS attempts,
           row_number() OVER (
               PARTITION BY user_id, lesson_id ORDER BY max(ts) DESC NULLS FIRST, course_id
           ) AS turn
    FROM synonym_attempts WHERE lesson_id IS NOT NULL GROUP BY user_id, lesson_id, course_id
)
SELECT user_id, lesson_id, count(*) AS courses,
       arg_min(course_id, turn) AS stored_course_id, arg_max(course_id, turn) AS measured_course_id,
       sum(attempts)::BIGINT AS attempts_total,
       (sum(attempts) - arg_max(attempts, turn))::BIGINT AS attempts_hidden
FROM courses
GROUP BY user_id, lesson_id
HAVING count(*) > 1
