SELECT DISTINCT user_id, lesson_id, question_id, is_correct, response_ms, ts FROM math_attempts
