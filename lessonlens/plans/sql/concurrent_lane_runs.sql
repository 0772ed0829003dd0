WITH runs AS (
    SELECT round_no, job_name, clock, round_no > 1 OR job_name <> 'spelling_ai_phase1' AS succeeds,
           if(round_no = 1 OR job_name = 'spelling_ai_phase1', last_processed_at,
              TIMESTAMPTZ '2025-04-25 00:00:00+00') AS mark
    FROM (VALUES ('synonym_ai_phase1'), ('spelling_ai_phase1'), ('math_ai_phase1')) jobs(job_name)
    LEFT JOIN job_checkpoints USING (job_name),
    (VALUES (1, TIMESTAMPTZ '2025-04-25 00:00:00+00'),
            (2, TIMESTAMPTZ '2025-05-01 00:00:00+00')) starts(round_no, clock)
), arrived AS (
    SELECT *, mark IS NULL OR ts > mark AS taken
    FROM runs JOIN lane_logs USING (job_name) WHERE succeeds AND received_at <= clock
), counts AS (
    SELECT round_no, job_name, count(*) FILTER (taken) AS attempts,
           count(DISTINCT (user_id, lesson_id, item)) FILTER (taken AND lane <> 'synonym') AS items,
           count(DISTINCT (user_id, course_id, lesson_id))
               FILTER (lane = 'synonym' AND lesson_id IS NOT NULL) AS lessons
    FROM arrived GROUP BY round_no, job_name
), word_counts AS (
    SELECT round_no, job_name, count(DISTINCT (user_id, course_id, lesson_id, word_id)) AS entries
    FROM arrived JOIN words ON lower(item) = lower(headword)
    WHERE taken AND lane = 'synonym' GROUP BY round_no, job_name
)
SELECT round_no, job_name, if(succeeds, 'SUCCESS', 'FAILED') AS status,
       coalesce(attempts, 0) AS attempts_taken,
       coalesce(entries, items, 0) AS rows_submitted,
       coalesce(lessons, 0) AS lesson_rows_submitted,
       mark AS mark_before, if(succeeds, clock, mark) AS mark_after,
       round_no + (SELECT count(*) FROM job_runs WHERE lane = runs.job_name) AS logged_runs
FROM runs
LEFT JOIN counts USING (round_no, job_name)
LEFT JOIN word_counts USING (round_no, job_name)
