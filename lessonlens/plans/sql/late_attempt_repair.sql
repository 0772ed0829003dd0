WITH covered AS (
    SELECT *, received_at > TIMESTAMPTZ '2025-04-01 00:00:00+00' AS is_late
    FROM spelling_attempts
    WHERE NOT is_late OR ts IS NULL OR ts <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
)
SELECT user_id, lesson_id, word AS headword,
       if(bool_and(is_late), 'insert', 'update') AS action,
       count(*) FILTER (is_late) AS late_attempts,
       count(*) AS attempts_total,
       count(*) FILTER (NOT is_correct) AS attempts_incorrect,
       count(*) FILTER (is_correct) / count(*) AS accuracy_rate,
       avg(response_ms) AS avg_response_ms,
       max(ts) AS last_attempt_at,
       max(ts) FILTER (NOT is_correct) AS last_incorrect_at,
       0.3 + 0.4 * accuracy_rate AS weakness_score
FROM covered
GROUP BY user_id, lesson_id, word
HAVING bool_or(is_late)
