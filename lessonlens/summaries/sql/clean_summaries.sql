SELECT reply_id, user_id, lesson_id, replied_at, summary AS summary_text FROM usable_replies
