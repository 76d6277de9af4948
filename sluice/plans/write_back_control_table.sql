WITH last AS (
    SELECT * FROM load_runs WHERE lower(trim(status)) = 'ok'
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY started_at DESC, run_id DESC, window_start DESC, window_end DESC, finished_at DESC NULLS LAST) = 1)
SELECT j.* REPLACE (
    CASE WHEN is_incremental = 1 AND l.job_id IS NOT NULL THEN l.window_start + INTERVAL 24 HOUR ELSE start_date_time END AS start_date_time,
    CASE WHEN is_incremental = 1 AND l.job_id IS NOT NULL THEN l.window_end + INTERVAL 24 HOUR ELSE end_date_time END AS end_date_time,
    CASE WHEN is_incremental = 1 AND l.job_id IS NOT NULL THEN coalesce(l.finished_at, l.started_at) ELSE execution_date END AS execution_date)
FROM etl_jobs j LEFT JOIN last l USING (job_id)
