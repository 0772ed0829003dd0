WITH missed AS (
    SELECT user_id, lesson_id, min(word_id) AS word_id
    FROM word_attempts
    WHERE NOT is_correct AND user_id IS NOT NULL AND lesson_id IS NOT NULL
    GROUP BY user_id, lesson_id, lower(headword)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY word_id) AS baskets FROM missed
)
SELECT a.word_id AS word_a, b.word_id AS word_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (user_id, lesson_id)) FROM missed)
           / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b USING (user_id, lesson_id)
WHERE a.word_id < b.word_id
GROUP BY a.word_id, b.word_id, a.baskets, b.baskets
HAVING count(*) >= 2
