WITH taken AS (
    SELECT * FROM answers WHERE user_id IS NOT NULL AND item IS NOT NULL
), per_learner AS (
    SELECT lane, item, avg(if(is_correct, 1, 0)) AS accuracy FROM taken GROUP BY lane, item, user_id
), learner_means AS (
    SELECT lane, item, avg(accuracy) AS mean_learner_accuracy FROM per_learner GROUP BY ALL
), items AS (
    SELECT lane, item, count(*) AS attempts, count(DISTINCT user_id) AS learners,
           count(*) FILTER (is_correct) / count(*) AS accuracy_rate, mean_learner_accuracy,
           median(response_ms) AS median_response_ms
    FROM taken JOIN learner_means USING (lane, item) GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY lane ORDER BY accuracy_rate) AS difficulty_rank FROM items
