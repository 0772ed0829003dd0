WITH judged AS (
    SELECT *,
           5 * response_ms::HUGEINT < quantile_disc(response_ms, 0.5) OVER (PARTITION BY lane, item)
               AS is_rapid
    FROM answers WHERE item IS NOT NULL AND response_ms > 0
)
SELECT lane, user_id, count(*) AS timed_attempts, count(*) FILTER (is_rapid) AS rapid_attempts,
       avg(if(is_correct, 1, 0)) FILTER (is_rapid) AS rapid_accuracy,
       avg(if(is_correct, 1, 0)) FILTER (NOT is_rapid) AS other_accuracy
FROM judged
WHERE user_id IS NOT NULL
GROUP BY ALL
