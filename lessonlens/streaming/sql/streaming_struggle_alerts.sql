WITH numbered AS (
    SELECT *, count(*) FILTER (is_correct) OVER (
        PARTITION BY user_id, lesson_id ORDER BY received_at, ts NULLS FIRST, is_correct
    ) AS stretch
    FROM math_attempts
    WHERE user_id IS NOT NULL AND lesson_id IS NOT NULL AND is_correct IS NOT NULL
)
SELECT user_id, lesson_id,
       row_number() OVER (PARTITION BY user_id, lesson_id ORDER BY stretch) AS alert_no,
       min(received_at) AS first_miss_at, list(received_at ORDER BY received_at)[3] AS alerted_at
FROM numbered
WHERE NOT is_correct
GROUP BY user_id, lesson_id, stretch
HAVING count(*) >= 3
