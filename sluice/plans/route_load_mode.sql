-- Load mode per job from its flag and cursor column.
SELECT job_id,
       CASE WHEN is_incremental = 0 THEN 'full'
            WHEN is_incremental = 1 AND incremental_field IS NOT NULL THEN 'window'
            WHEN is_incremental = 1 THEN 'snapshot' ELSE 'skip' END AS mode
FROM etl_jobs
