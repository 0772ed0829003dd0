WITH colliding AS (
    SELECT lower(headword) AS headword, count(*) AS entries,
           list(word_id ORDER BY word_id) AS word_ids
    FROM words WHERE headword IS NOT NULL GROUP BY 1 HAVING count(*) > 1
), logged AS (
    SELECT lower(headword) AS headword, count(*) AS uses FROM synonym_attempts GROUP BY 1
)
SELECT headword, entries, word_ids, coalesce(uses, 0) AS attempts,
       coalesce(uses, 0) * (entries - 1) AS extra_counts
FROM colliding LEFT JOIN logged USING (headword)
