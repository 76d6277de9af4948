-- State rows after run 1 (jobs 101, 104, 301) and run 2 (job 101 again).
SELECT job_id, 1 AS run_seq, start_date_time + INTERVAL 1 DAY AS window_start,
       end_date_time + INTERVAL 1 DAY AS window_end,
       CASE WHEN is_incremental = 1 AND incremental_field IS NULL
                 AND NOT coalesce(source_updated_at BETWEEN start_date_time AND end_date_time, false)
            THEN execution_date ELSE TIMESTAMP '2025-01-02 00:00:00' END AS last_run_at
FROM etl_jobs WHERE job_id IN (101, 104, 301)
UNION ALL
SELECT job_id, 2, start_date_time + INTERVAL 2 DAY, end_date_time + INTERVAL 2 DAY, TIMESTAMP '2025-01-03 00:00:00'
FROM etl_jobs WHERE job_id = 101
