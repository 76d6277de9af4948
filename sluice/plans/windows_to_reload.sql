-- Windows attempted but never loaded successfully.
WITH t AS (SELECT *, lower(trim(status)) AS st FROM (SELECT DISTINCT * FROM load_runs)),
g AS (SELECT job_id, window_start, window_end, count(DISTINCT run_id) AS attempts, bool_or(st = 'ok') AS any_ok
      FROM t GROUP BY job_id, window_start, window_end),
l AS (SELECT job_id, window_start, window_end, st FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id, window_start, window_end
                                     ORDER BY started_at DESC, run_id DESC, st DESC) AS rn FROM t) WHERE rn = 1)
SELECT g.job_id, g.window_start, g.window_end, g.attempts, l.st AS last_status
FROM g JOIN l USING (job_id, window_start, window_end) WHERE NOT g.any_ok
