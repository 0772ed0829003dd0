WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY lane, user_id, item ORDER BY ts, is_correct) AS n
    FROM graded_answers
), streaks AS (
    SELECT *,
           n - max(if(is_correct, 0, n)) OVER (PARTITION BY lane, user_id, item ORDER BY n)
               AS streak
    FROM numbered
)
SELECT lane, user_id, item, count(*) AS graded_attempts,
       max(streak) AS longest_streak, arg_max(streak, n) AS current_streak,
       min(n) FILTER (streak = 3) AS attempts_to_mastery, min(ts) FILTER (streak = 3) AS mastered_at
FROM streaks
GROUP BY ALL
