-- Runs per job by outcome, and when each outcome last happened.
WITH t AS (SELECT *, lower(trim(status)) AS st FROM (SELECT DISTINCT * FROM load_runs))
SELECT job_id, count(DISTINCT run_id) AS attempts,
       count(DISTINCT CASE WHEN st = 'ok' THEN run_id END) AS ok_runs,
       count(DISTINCT CASE WHEN st = 'failed' THEN run_id END) AS failed_runs,
       count(DISTINCT CASE WHEN st = 'running' THEN run_id END) AS running_runs,
       max(CASE WHEN st = 'ok' THEN finished_at END) AS last_ok_finished_at,
       max(CASE WHEN st = 'failed' THEN started_at END) AS last_failed_started_at
FROM t GROUP BY job_id
