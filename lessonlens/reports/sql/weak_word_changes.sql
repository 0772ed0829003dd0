WITH versions AS (
    SELECT 'old' AS version, * FROM word_attempts
    WHERE received_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
    UNION ALL
    SELECT 'new', * FROM word_attempts
), lists AS (
    SELECT version, user_id, lesson_id, word_id,
           row_number() OVER (
               PARTITION BY version, user_id, lesson_id
               ORDER BY count(*) FILTER (is_correct) / count(*),
                        count(*) FILTER (NOT is_correct) DESC, word_id
           )::INTEGER AS position
    FROM versions WHERE lesson_id IS NOT NULL
    GROUP BY version, user_id, lesson_id, word_id
    QUALIFY position <= 5
), places AS (
    SELECT user_id, lesson_id, word_id,
           max(position) FILTER (version = 'old') AS old_position,
           max(position) FILTER (version = 'new') AS new_position
    FROM lists GROUP BY ALL
)
SELECT user_id, lesson_id, word_id,
       CASE WHEN old_position IS NULL THEN 'entered'
            WHEN new_position IS NULL THEN 'left'
            ELSE 'moved' END AS change,
       old_position, new_position
FROM places
WHERE old_position IS DISTINCT FROM new_position
