WITH taken AS (
    SELECT * FROM answers WHERE lane <> 'synonym' AND lesson_id IS NOT NULL
), items AS (
    SELECT lane, user_id, lesson_id, item,
           count(*) FILTER (NOT is_correct) AS attempts_incorrect,
           count(*) FILTER (is_correct) / count(*) AS accuracy_rate
    FROM taken WHERE item IS NOT NULL GROUP BY ALL
), lists AS (
    SELECT lane, user_id, lesson_id,
           list(item ORDER BY accuracy_rate, attempts_incorrect DESC, item)[1:5] AS weakest
    FROM items GROUP BY lane, user_id, lesson_id
), lessons AS (
    SELECT lane, user_id, lesson_id,
           count(*) AS attempts_total,
           count(*) FILTER (is_correct) / count(*) AS accuracy_rate,
           avg(response_ms) AS avg_response_ms,
           max(ts) AS last_attempt_at
    FROM taken GROUP BY ALL
)
SELECT s.*, coalesce(weakest, []) AS top_weak_items
FROM lessons s
LEFT JOIN lists l
    ON s.lane = l.lane AND s.user_id IS NOT DISTINCT FROM l.user_id AND s.lesson_id = l.lesson_id
