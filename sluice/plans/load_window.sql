-- Job 102's window rows, all columns.
SELECT t.* FROM txn_log t, etl_jobs j
WHERE j.job_id = 102 AND t.created_at BETWEEN j.start_date_time AND j.end_date_time
