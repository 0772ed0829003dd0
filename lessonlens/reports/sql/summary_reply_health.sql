SELECT (r.replied_at AT TIME ZONE 'UTC')::DATE AS reply_date, count(*) AS calls,
       count(*) FILTER (r.reply_text IS NULL) AS failed,
       count(r.reply_text) FILTER (summary IS NULL) AS blank,
       count(summary) AS usable,
       count(DISTINCT r.user_id || '/' || r.lesson_id) AS lessons,
       avg(length(summary)) AS avg_summary_length
FROM summary_replies r LEFT JOIN usable_replies USING (reply_id)
GROUP BY ALL
