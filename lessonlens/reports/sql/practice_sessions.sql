WITH marked AS (
    SELECT *, coalesce(
        ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true
    ) AS opens
    FROM answers WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS n
    FROM marked
)
SELECT user_id, n AS session_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS attempts,
       count(DISTINCT lane) AS lanes, count(*) FILTER (is_correct) / count(*) AS accuracy_rate
FROM numbered
GROUP BY user_id, n
