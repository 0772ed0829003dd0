WITH latest AS (
    SELECT user_id, lesson_id, max(replied_at) AS summarised_at FROM usable_replies GROUP BY ALL
)
SELECT user_id, lesson_id, if(summarised_at IS NULL, 'missing', 'stale') AS state, summarised_at,
       count(*) FILTER (summarised_at IS NULL OR received_at > summarised_at) AS new_attempts,
       count(*) AS attempts_total
FROM synonym_attempts LEFT JOIN latest USING (user_id, lesson_id)
WHERE user_id IS NOT NULL AND lesson_id IS NOT NULL
GROUP BY user_id, lesson_id, summarised_at
HAVING new_attempts > 0
