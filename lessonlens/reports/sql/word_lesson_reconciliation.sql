WITH matched AS (
    SELECT *, (SELECT count(*) FROM words w WHERE lower(w.headword) = lower(a.headword)) AS matches
    FROM synonym_attempts a WHERE lesson_id IS NOT NULL
)
SELECT user_id, course_id, lesson_id, count(*) AS lesson_attempts,
       count(*) FILTER (headword IS NULL) AS null_headwords,
       count(headword) FILTER (matches = 0) AS unknown_headwords,
       sum(greatest(matches - 1, 0))::BIGINT AS extra_matches,
       sum(matches)::BIGINT AS word_attempts
FROM matched
GROUP BY ALL
