-- Target path, source URL and qualified table name from catalog text as stored.
SELECT j.job_id, j.location || j.hdfs_file_name AS target_path, p.jdbc_url || j.schema_name AS source_url,
       j.schema_name || '.' || j.table_name AS qualified_table
FROM etl_jobs j LEFT JOIN conn_profiles p ON j.profile_id = p.profile_id
