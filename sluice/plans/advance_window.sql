-- Windows of the listed jobs moved one day on.
SELECT job_id,
       CASE WHEN job_id IN (101, 102, 110, 112, 902, 301) THEN start_date_time + INTERVAL 1 DAY ELSE start_date_time END AS start_date_time,
       CASE WHEN job_id IN (101, 102, 110, 112, 902, 301) THEN end_date_time + INTERVAL 1 DAY ELSE end_date_time END AS end_date_time
FROM etl_jobs
