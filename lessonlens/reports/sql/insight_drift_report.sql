WITH arrived AS (
    SELECT *, coalesce(ts > TIMESTAMPTZ '2025-04-01 00:00:00+00', false) AS in_second_run
    FROM math_attempts WHERE received_at <= TIMESTAMPTZ '2025-05-01 00:00:00+00'
), marked AS (
    SELECT *, if(
        bool_or(in_second_run) OVER (PARTITION BY user_id, lesson_id, question_id),
        in_second_run,
        received_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
    ) AS is_stored
    FROM arrived
)
SELECT user_id, lesson_id, question_id::VARCHAR AS question_id,
       if(bool_or(is_stored), 'partial', 'missing') AS kind,
       count(*) FILTER (is_stored) AS stored_attempts, count(*) AS rebuilt_attempts,
       avg(if(is_correct, 1, 0)) FILTER (is_stored) AS stored_accuracy,
       avg(if(is_correct, 1, 0)) AS rebuilt_accuracy
FROM marked
GROUP BY user_id, lesson_id, question_id
HAVING stored_attempts <> rebuilt_attempts
