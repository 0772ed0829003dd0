WITH runs(clock, mark) AS (
    VALUES (TIMESTAMPTZ '2025-04-01 00:00:00+00', NULL),
           (TIMESTAMPTZ '2025-05-01 00:00:00+00', TIMESTAMPTZ '2025-04-01 00:00:00+00')
), stored_words AS (
    SELECT user_id, lesson_id, word_id,
           count(*) FILTER (NOT is_correct) AS attempts_incorrect,
           count(*) FILTER (is_correct) / count(*) AS accuracy_rate,
           max(ts) AS last_attempt_at
    FROM word_attempts JOIN runs ON received_at <= clock AND (mark IS NULL OR ts > mark)
    GROUP BY user_id, course_id, lesson_id, word_id, clock
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, lesson_id, word_id
        ORDER BY clock DESC, last_attempt_at NULLS LAST, course_id DESC
    )
), lists AS (
    SELECT user_id, lesson_id,
           list(word_id ORDER BY accuracy_rate, attempts_incorrect DESC, word_id)[1:5] AS word_ids
    FROM stored_words GROUP BY user_id, lesson_id
), submitted AS (
    SELECT user_id, course_id, lesson_id, clock,
           count(*) FILTER (is_correct) / count(*) AS accuracy_rate,
           avg(response_ms) AS avg_response_ms,
           max(ts) AS last_attempt_at
    FROM synonym_attempts JOIN runs ON received_at <= clock
    WHERE lesson_id IS NOT NULL
    GROUP BY user_id, course_id, lesson_id, clock
)
SELECT s.user_id, first_value(s.course_id) OVER applied AS course_id, s.lesson_id,
       accuracy_rate, avg_response_ms, last_attempt_at,
       coalesce(word_ids, [])::VARCHAR AS top_weak_word_ids,
       NULL::VARCHAR AS summary_text, clock AS evaluated_at, 'phase1-v1' AS model_version
FROM submitted s
LEFT JOIN lists l ON s.user_id IS NOT DISTINCT FROM l.user_id AND s.lesson_id = l.lesson_id
WINDOW applied AS (
    PARTITION BY s.user_id, s.lesson_id
    ORDER BY clock, last_attempt_at DESC NULLS FIRST, s.course_id
)
QUALIFY lead(clock) OVER applied IS NULL
