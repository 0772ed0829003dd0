WITH runs(run_no, status, clock, mark) AS (
    VALUES (1, 'SUCCESS', TIMESTAMPTZ '2025-04-01 00:00:00+00', NULL),
        (2, 'FAILED', TIMESTAMPTZ '2025-04-15 00:00:00+00', TIMESTAMPTZ '2025-04-01 00:00:00+00'),
        (3, 'SUCCESS', TIMESTAMPTZ '2025-05-01 00:00:00+00', TIMESTAMPTZ '2025-04-01 00:00:00+00')
), submitted AS (
    SELECT run_no, user_id, lesson_id, question_id, count(*) AS attempts
    FROM math_attempts JOIN runs ON received_at <= clock AND (mark IS NULL OR ts > mark)
    GROUP BY ALL
), kept AS (
    SELECT r.run_no, arg_max(attempts, s.run_no) AS attempts
    FROM runs r JOIN submitted s ON s.run_no <= r.run_no
    GROUP BY r.run_no, user_id, lesson_id, question_id
)
SELECT run_no, status, mark AS mark_before, if(status = 'SUCCESS', clock, mark) AS mark_after,
       (SELECT count(*) FROM submitted s WHERE s.run_no = r.run_no AND status = 'SUCCESS')
           AS rows_submitted,
       (SELECT count(*) FROM kept k WHERE k.run_no = r.run_no) AS stored_rows,
       (SELECT coalesce(sum(attempts), 0)::BIGINT FROM kept k WHERE k.run_no = r.run_no)
           AS stored_attempts,
       if(status = 'FAILED', 'Recovery drill: stopped before the mark was stored', NULL)
           AS error_message
FROM runs r
