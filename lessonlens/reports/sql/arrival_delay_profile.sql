WITH banded AS (
    SELECT lane, user_id, list_min([
        minutes FOR minutes IN [1, 10, 60, 360, 1440, 10080, 40320]
        IF received_at <= ts + to_minutes(minutes)
    ]) AS within_minutes
    FROM answers WHERE ts IS NOT NULL
)
SELECT lane, within_minutes, count(*) AS attempts, count(DISTINCT user_id) AS learners,
       sum(count(*)) OVER (PARTITION BY lane ORDER BY within_minutes NULLS LAST)
           / sum(count(*)) OVER (PARTITION BY lane) AS share_arrived
FROM banded
GROUP BY lane, within_minutes
