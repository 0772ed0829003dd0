WITH items AS (
    SELECT lane, user_id, course_id, lesson_id, item, ts FROM lane_logs WHERE lane <> 'synonym'
    UNION ALL
    SELECT 'synonym', user_id, course_id, lesson_id, word_id::VARCHAR, ts FROM word_attempts
)
SELECT lane,
       row_number() OVER (
           PARTITION BY lane
           ORDER BY max(ts) DESC NULLS FIRST, user_id NULLS FIRST, course_id NULLS FIRST,
                    lesson_id NULLS FIRST, item NULLS FIRST
       )::INTEGER AS position,
       user_id, course_id, lesson_id, item, count(*) AS attempts_total, max(ts) AS last_attempt_at
FROM items
GROUP BY lane, user_id, course_id, lesson_id, item
QUALIFY position <= 500
