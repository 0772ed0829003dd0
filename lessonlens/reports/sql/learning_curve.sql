WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY lane, user_id, item ORDER BY ts, is_correct, response_ms NULLS FIRST
    ) AS try_no
    FROM graded_answers
)
SELECT lane, try_no, count(*) AS attempts,
       count(*) FILTER (is_correct) / count(*) AS accuracy_rate,
       avg(response_ms) AS avg_response_ms
FROM numbered
GROUP BY ALL
