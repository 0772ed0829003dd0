WITH scores AS (
    SELECT lane, lesson_id, user_id, count(*) FILTER (is_correct) / count(*) AS accuracy_rate
    FROM answers WHERE user_id IS NOT NULL AND lesson_id IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER lesson AS learners,
       rank() OVER (lesson ORDER BY accuracy_rate DESC) AS standing,
       (rank() OVER (lesson ORDER BY accuracy_rate) - 1) / count(*) OVER lesson AS share_below,
       median(accuracy_rate) OVER lesson AS lesson_median
FROM scores
WINDOW lesson AS (PARTITION BY lane, lesson_id)
