WITH skills AS (
    SELECT lane, user_id, lower(item) AS word, 2 * count(*) FILTER (is_correct) < count(*) AS weak
    FROM answers GROUP BY ALL
)
SELECT word, count(*) AS learners,
       count(*) FILTER (m.weak AND s.weak) AS weak_both,
       count(*) FILTER (m.weak AND NOT s.weak) AS weak_meaning_only,
       count(*) FILTER (NOT m.weak AND s.weak) AS weak_spelling_only,
       count(*) FILTER (NOT m.weak AND NOT s.weak) AS weak_neither
FROM skills m JOIN skills s USING (user_id, word)
WHERE m.lane = 'synonym' AND s.lane = 'spelling'
GROUP BY word
