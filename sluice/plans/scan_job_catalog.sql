-- The normalised job plan: catalog columns under plan names, URL prefix and load mode.
SELECT j.job_id, j.profile_id AS connection_id, j.schema_name AS source_schema, j.table_name AS source_table,
       j.location AS target_prefix, j.hdfs_file_name AS target_name, j.is_incremental,
       j.incremental_field AS cursor_column, j.source_updated_at, j.start_date_time AS window_start,
       j.end_date_time AS window_end, j.execution_date AS last_run_at, p.jdbc_url AS url_prefix,
       CASE WHEN j.is_incremental = 0 THEN 'full'
            WHEN j.is_incremental = 1 AND j.incremental_field IS NOT NULL THEN 'window'
            WHEN j.is_incremental = 1 THEN 'snapshot' ELSE 'skip' END AS mode
FROM etl_jobs j LEFT JOIN conn_profiles p ON j.profile_id = p.profile_id
