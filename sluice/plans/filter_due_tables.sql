-- Jobs whose source changed inside their own window.
SELECT job_id, table_name, source_updated_at, start_date_time, end_date_time
FROM etl_jobs WHERE source_updated_at BETWEEN start_date_time AND end_date_time
