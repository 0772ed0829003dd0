WITH word_measures AS (
    SELECT user_id, course_id, lesson_id, word_id,
           count(*) FILTER (NOT is_correct) AS attempts_incorrect,
           count(*) FILTER (is_correct) / count(*) AS accuracy_rate
    FROM word_attempts GROUP BY ALL
), lists AS (
    SELECT user_id, course_id, lesson_id,
           list(word_id ORDER BY accuracy_rate, attempts_incorrect DESC, word_id)[1:5] AS word_ids
    FROM word_measures GROUP BY user_id, course_id, lesson_id
), lessons AS (
    SELECT user_id, course_id, lesson_id, count(*) AS attempts_total,
           round_even(count(*) FILTER (is_correct) / count(*) * 100, 0)::BIGINT AS accuracy_pct,
           trunc(avg(response_ms))::BIGINT AS response_ms
    FROM synonym_attempts WHERE lesson_id IS NOT NULL GROUP BY ALL
)
SELECT s.*, coalesce(array_to_string(word_ids, ', '), '') AS focus_words,
       concat_ws(
           chr(10),
           'Write a neutral summary of one lesson for the learner''s parents.',
           '',
           'Attempts: ' || attempts_total,
           'Accuracy: ' || accuracy_pct || '%',
           'Response time (ms): ' || coalesce(response_ms::VARCHAR, 'n/a'),
           'Focus words: ' || coalesce(array_to_string(word_ids, ', '), ''),
           '',
           'Give no advice and no forecast. Keep a calm tone and write one or two sentences.'
       ) AS prompt
FROM lessons s
LEFT JOIN lists l ON s.user_id IS NOT DISTINCT FROM l.user_id
    AND s.course_id = l.course_id AND s.lesson_id = l.lesson_id
