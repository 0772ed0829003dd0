-- Views that the SQL definitions share.
WITH synonym_attempts AS (
    SELECT * FROM attempts WHERE course_id BETWEEN 2 AND 9
), word_attempts AS (
    -- An attempt counts once for every dictionary entry that equals it up to case.
    SELECT a.* EXCLUDE (headword), w.word_id, w.headword
    FROM synonym_attempts a JOIN words w ON lower(a.headword) = lower(w.headword)
), whole_logs AS (
    SELECT 'synonym' AS lane, user_id, course_id, lesson_id, headword AS item,
           is_correct, response_ms, ts, received_at
    FROM attempts
    UNION ALL
    SELECT 'spelling', user_id, NULL, lesson_id, word, is_correct, response_ms, ts, received_at
    FROM spelling_attempts
    UNION ALL
    SELECT 'math', user_id, NULL, lesson_id, question_id::VARCHAR,
           is_correct, response_ms, ts, received_at
    FROM math_attempts
), lane_logs AS (
    SELECT *, lane || '_ai_phase1' AS job_name
    FROM whole_logs WHERE lane <> 'synonym' OR course_id BETWEEN 2 AND 9
), answers AS (
    SELECT * REPLACE (if(lane = 'synonym', lower(item), item) AS item) FROM lane_logs
), graded_answers AS (
    SELECT * FROM answers
    WHERE user_id IS NOT NULL AND item IS NOT NULL AND ts IS NOT NULL AND is_correct IS NOT NULL
), usable_replies AS (
    SELECT *, regexp_replace(reply_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS summary
    FROM summary_replies WHERE regexp_matches(reply_text, '[^\t-\r\x85\pZ]')
)
