-- A whole copy of accounts when job 301 is due, else nothing.
SELECT a.* FROM accounts a
WHERE EXISTS (SELECT 1 FROM etl_jobs j WHERE j.job_id = 301 AND j.source_updated_at BETWEEN j.start_date_time AND j.end_date_time)
