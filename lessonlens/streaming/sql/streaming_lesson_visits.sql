WITH marked AS (
    SELECT *, coalesce(
        ts > lag(ts) OVER (PARTITION BY user_id, lesson_id ORDER BY ts) + INTERVAL 10 MINUTE, true
    ) AS opens
    FROM spelling_attempts WHERE user_id IS NOT NULL AND lesson_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id, lesson_id ORDER BY ts) AS n
    FROM marked
)
SELECT user_id, lesson_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS attempts,
       count(*) FILTER (is_correct) / count(*) AS accuracy_rate
FROM numbered
GROUP BY user_id, lesson_id, n
