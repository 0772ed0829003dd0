WITH quotes AS (
    SELECT DISTINCT reply_id, user_id, lesson_id, replied_at,
           unnest(regexp_extract_all(lower(reply_text), '["“]([\pL\pM\pN''’-]+)[.,]?["”]', 1))
               AS word
    FROM summary_replies WHERE user_id IS NOT NULL AND lesson_id IS NOT NULL
), asked AS (
    SELECT user_id, lesson_id, received_at,
           regexp_replace(lower(headword), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS word
    FROM synonym_attempts
)
SELECT reply_id, user_id, lesson_id, replied_at, word, min(received_at) AS first_received_at
FROM quotes LEFT JOIN asked USING (user_id, lesson_id, word)
GROUP BY reply_id, user_id, lesson_id, replied_at, word
HAVING count(*) FILTER (received_at <= replied_at) = 0
