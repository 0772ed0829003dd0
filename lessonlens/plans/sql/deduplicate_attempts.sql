SELECT user_id, course_id, lesson_id, headword, is_correct, response_ms, ts,
       min(received_at) AS received_at, count(*) AS copies
FROM attempts
GROUP BY ALL
