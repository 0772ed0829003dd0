WITH entries AS (
    SELECT lower(headword) AS entry,
           regexp_replace(entry, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped
    FROM words WHERE headword IS NOT NULL
), logged AS (
    SELECT lower(headword) AS headword,
           count(*) AS attempts, count(DISTINCT user_id) AS users, max(ts) AS last_seen_at
    FROM synonym_attempts WHERE headword IS NOT NULL GROUP BY 1
)
SELECT *,
       regexp_replace(headword, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
           IN (SELECT stripped FROM entries) AS matches_when_stripped
FROM logged
WHERE headword NOT IN (SELECT entry FROM entries)
