WITH dated AS (
    SELECT user_id, date_trunc('week', ts AT TIME ZONE 'UTC')::DATE AS week_start
    FROM answers WHERE user_id IS NOT NULL AND ts IS NOT NULL
), cohorts AS (
    SELECT user_id, min(week_start) AS cohort_week,
           count(*) OVER (PARTITION BY min(week_start)) AS cohort_size
    FROM dated GROUP BY user_id
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS active_learners, active_learners / cohort_size AS retention
FROM dated JOIN cohorts USING (user_id)
GROUP BY cohort_week, week_start, cohort_size
