SELECT user_id, lesson_id, count(*) AS graded_attempts,
       list_reduce(
           list_prepend(0.3, list(is_correct::DOUBLE ORDER BY ts, is_correct)),
           lambda p, hit: 0.1 + 0.88 * if(
               hit = 1,
               0.9 * p / (0.9 * p + 0.25 * (1 - p)),
               0.1 * p / (0.1 * p + 0.75 * (1 - p))
           )
       ) AS p_known
FROM math_attempts
WHERE user_id IS NOT NULL AND lesson_id IS NOT NULL AND ts IS NOT NULL AND is_correct IS NOT NULL
GROUP BY user_id, lesson_id
