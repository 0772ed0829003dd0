WITH weeks AS (
    SELECT lane, user_id, date_trunc('week', ts AT TIME ZONE 'UTC')::DATE AS week_start,
           count(*) AS attempts, count(*) FILTER (is_correct) AS correct,
           avg(response_ms) AS avg_response_ms
    FROM answers WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT w.lane, w.user_id, w.week_start, w.attempts,
       w.correct / w.attempts AS accuracy_rate, w.avg_response_ms,
       max(p.correct / p.attempts) FILTER (p.week_start = w.week_start - 7) AS previous_accuracy,
       sum(p.correct) / sum(p.attempts) AS four_week_accuracy
FROM weeks w
JOIN weeks p ON p.lane = w.lane AND p.user_id = w.user_id
    AND p.week_start BETWEEN w.week_start - 21 AND w.week_start
GROUP BY ALL
