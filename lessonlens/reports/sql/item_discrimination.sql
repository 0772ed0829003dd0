WITH first_tries AS (
    SELECT user_id, item::BIGINT AS question_id,
           first(is_correct ORDER BY ts, is_correct)::INTEGER AS score
    FROM graded_answers WHERE lane = 'math' GROUP BY user_id, item
), scored AS (
    SELECT *, (sum(score) OVER learner - score) / (count(*) OVER learner - 1) AS rest
    FROM first_tries
    WINDOW learner AS (PARTITION BY user_id)
    QUALIFY count(*) OVER learner > 1
)
SELECT question_id, count(*) AS learners, avg(score) AS first_try_accuracy,
       if(count(DISTINCT score) > 1 AND count(DISTINCT rest) > 1, corr(score, rest), NULL)
           AS discrimination
FROM scored
GROUP BY question_id
