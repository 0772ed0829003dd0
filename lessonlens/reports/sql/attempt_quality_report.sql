SELECT lane, (received_at AT TIME ZONE 'UTC')::DATE AS arrival_date, count(*) AS attempts,
       count(*) FILTER (user_id IS NULL) AS null_user,
       count(*) FILTER (lesson_id IS NULL) AS null_lesson,
       count(*) FILTER (item IS NULL) AS null_item,
       count(*) FILTER (is_correct IS NULL) AS null_outcome,
       count(*) FILTER (response_ms IS NULL) AS null_response,
       count(*) FILTER (ts IS NULL) AS null_ts,
       count(*) FILTER (response_ms <= 0) AS bad_response,
       count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (ts > received_at + INTERVAL 1 HOUR) AS ahead
FROM whole_logs
GROUP BY ALL
