WITH lessons AS (
    SELECT user_id, date_trunc('minute', ts) AS minute_start, lane, lesson_id,
           count(*) AS attempts, min(ts) AS first_ts, max(ts) AS last_ts
    FROM answers
    WHERE user_id IS NOT NULL AND lesson_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), interleaved AS (
    SELECT user_id, count(DISTINCT minute_start) AS parallel_minutes
    FROM lessons a JOIN lessons b USING (user_id, minute_start)
    WHERE (a.lane, a.lesson_id) < (b.lane, b.lesson_id)
        AND a.first_ts < b.last_ts AND b.first_ts < a.last_ts
    GROUP BY user_id
), days AS (
    SELECT user_id, sum(attempts) AS attempts, count(DISTINCT minute_start) AS minutes,
           count(DISTINCT hour(minute_start)) >= 6 AS is_long
    FROM lessons GROUP BY user_id, minute_start::DATE
), accounts AS (
    SELECT user_id, sum(attempts)::BIGINT AS attempts, sum(minutes)::BIGINT AS active_minutes,
           coalesce(max(parallel_minutes), 0) AS parallel_minutes,
           count(*) AS active_days, count(*) FILTER (is_long) AS long_days
    FROM days LEFT JOIN interleaved USING (user_id)
    GROUP BY user_id
), signs AS (
    SELECT user_id, parallel_minutes AS k, active_minutes AS n, 0.02::DOUBLE AS usual FROM accounts
    UNION ALL
    SELECT user_id, long_days, active_days, 0.005 FROM accounts
), weighed AS (
    SELECT user_id, sum(CASE WHEN k / n <= usual THEN 0 WHEN k = n THEN -k * ln(usual) ELSE
               k * ln(k / n / usual) + (n - k) * ln((1 - k / n) / (1 - usual)) END) AS evidence
    FROM signs GROUP BY user_id HAVING sum(k) > 0
)
SELECT *, evidence >= ln(1000) AS is_shared FROM accounts JOIN weighed USING (user_id)
