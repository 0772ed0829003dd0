WITH lanes AS (
    SELECT user_id, lane, count(*) FILTER (is_correct) / count(*) AS accuracy
    FROM answers GROUP BY ALL
), weakest AS (
    SELECT user_id, first(lane ORDER BY accuracy, lane) AS weakest_lane FROM lanes GROUP BY user_id
)
SELECT user_id,
       count(*) FILTER (lane = 'synonym') AS synonym_attempts,
       count(*) FILTER (lane = 'spelling') AS spelling_attempts,
       count(*) FILTER (lane = 'math') AS math_attempts,
       avg(if(is_correct, 1, 0)) FILTER (lane = 'synonym') AS synonym_accuracy,
       avg(if(is_correct, 1, 0)) FILTER (lane = 'spelling') AS spelling_accuracy,
       avg(if(is_correct, 1, 0)) FILTER (lane = 'math') AS math_accuracy,
       weakest_lane,
       count(DISTINCT (ts AT TIME ZONE 'UTC')::DATE) AS active_days,
       max(ts) AS last_attempt_at
FROM answers JOIN weakest USING (user_id)
GROUP BY user_id, weakest_lane
