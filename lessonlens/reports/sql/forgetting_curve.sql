WITH reviews AS (
    SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER in_order)) // 86400000000 AS gap_days
    FROM graded_answers
    WINDOW in_order AS (PARTITION BY lane, user_id, item ORDER BY ts, is_correct)
    QUALIFY lag(is_correct) OVER in_order
)
SELECT lane, gap_days, count(*) AS reviews, count(DISTINCT user_id) AS learners,
       count(*) FILTER (is_correct) / count(*) AS recall_rate
FROM reviews
GROUP BY ALL
