WITH measures AS (
    SELECT user_id, lesson_id, word_id, headword,
           count(*) AS attempts_total,
           count(*) FILTER (NOT is_correct) AS attempts_incorrect,
           count(*) FILTER (is_correct) / count(*) AS accuracy_rate
    FROM word_attempts WHERE lesson_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, lesson_id,
       row_number() OVER (
           PARTITION BY user_id, lesson_id ORDER BY accuracy_rate, attempts_incorrect DESC, word_id
       )::INTEGER AS position,
       word_id, headword, attempts_total, attempts_incorrect,
       0.3 + 0.4 * accuracy_rate AS weakness_score
FROM measures
QUALIFY position <= 5
