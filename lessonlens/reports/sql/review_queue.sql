WITH open_misses AS (
    SELECT * FROM graded_answers
    QUALIFY ts > coalesce(
        max(ts) FILTER (is_correct) OVER (PARTITION BY lane, user_id, item), '-infinity'
    )
)
SELECT lane, user_id,
       row_number() OVER (
           PARTITION BY lane, user_id ORDER BY count(*) DESC, max(ts) DESC, item
       )::INTEGER AS position,
       item, count(*) AS open_misses, max(ts) AS last_incorrect_at
FROM open_misses
GROUP BY lane, user_id, item
QUALIFY position <= 10
