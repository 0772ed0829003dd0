SELECT lane, (received_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
       count(*) AS attempts, count(DISTINCT user_id) AS users, count(DISTINCT item) AS items,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM whole_logs
GROUP BY ALL
