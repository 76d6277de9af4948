-- Last ok run per job, the next window, and distinct failed runs since.
WITH s AS (SELECT *, lower(trim(status)) AS st FROM (SELECT DISTINCT * FROM load_runs)),
last_ok AS (
    SELECT job_id, run_id, window_start, window_end, started_at FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY started_at DESC, run_id DESC) AS rn
        FROM s WHERE st = 'ok') WHERE rn = 1),
jobs AS (SELECT DISTINCT job_id FROM load_runs)
SELECT j.job_id, l.run_id AS last_ok_run_id, l.window_start AS last_ok_window_start,
       l.window_end AS last_ok_window_end, l.window_start + INTERVAL 1 DAY AS next_window_start,
       l.window_end + INTERVAL 1 DAY AS next_window_end,
       (SELECT count(DISTINCT f.run_id) FROM s f
        WHERE f.job_id = j.job_id AND f.st = 'failed' AND (l.started_at IS NULL OR f.started_at > l.started_at)) AS failed_since
FROM jobs j LEFT JOIN last_ok l ON j.job_id = l.job_id
