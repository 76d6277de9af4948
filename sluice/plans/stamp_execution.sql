-- Run stamps with the listed jobs stamped at the run time.
SELECT job_id, CASE WHEN job_id IN (101, 104, 301) THEN TIMESTAMP '2025-01-02 00:00:00' ELSE execution_date END AS execution_date
FROM etl_jobs
