WITH lessons AS (
    SELECT user_id, lesson_id, min(received_at) AS first_arrival
    FROM synonym_attempts
    WHERE lesson_id IS NOT NULL AND received_at <= TIMESTAMPTZ '2025-05-01 00:00:00+00'
    GROUP BY ALL
), replies AS (
    SELECT *, replied_at > TIMESTAMPTZ '2025-04-01 00:00:00+00' AS is_recent
    FROM usable_replies WHERE replied_at <= TIMESTAMPTZ '2025-05-01 00:00:00+00'
)
SELECT l.user_id, l.lesson_id, summary AS summary_text,
       if(is_recent, 'phase1-v1+llm', 'phase1-v1') AS model_version
FROM lessons l
LEFT JOIN replies r ON l.user_id = r.user_id AND l.lesson_id = r.lesson_id
    AND (is_recent OR first_arrival <= TIMESTAMPTZ '2025-04-01 00:00:00+00')
QUALIFY 1 = row_number() OVER (
    PARTITION BY l.user_id, l.lesson_id ORDER BY replied_at DESC, reply_id DESC
)
