SELECT CASE grouping(course_id, lesson_id) WHEN 0 THEN 'lesson' WHEN 1 THEN 'course' ELSE 'all' END
           AS level,
       course_id, lesson_id,
       count(*) AS attempts_total,
       count(*) FILTER (NOT is_correct) AS attempts_incorrect,
       count(*) FILTER (is_correct) / count(*) AS accuracy_rate,
       avg(response_ms) AS avg_response_ms,
       count(DISTINCT user_id) AS learners
FROM synonym_attempts
GROUP BY ROLLUP (course_id, lesson_id)
HAVING count(*) > 0
