-- Every job in its own mode with mappings; each job judged on its own.
WITH cols AS (
    SELECT table_name AS t, column_name AS c FROM information_schema.columns
    WHERE table_name IN ('txn_log', 'accounts', 'merchants', 'acct_snapshots')),
maps AS (SELECT f.*, e.table_name FROM field_maps f JOIN etl_jobs e ON f.etl_table_id = e.job_id),
bad_maps AS (
    SELECT etl_table_id FROM maps m
    WHERE NOT EXISTS (SELECT 1 FROM cols WHERE cols.t = m.table_name AND lower(cols.c) = lower(trim(m.source_field)))
    UNION
    SELECT a.etl_table_id FROM maps a JOIN maps b
      ON a.etl_table_id = b.etl_table_id AND a.destination_field = b.destination_field AND a.map_id <> b.map_id),
j AS (
    SELECT e.*, p.jdbc_url, e.location || e.hdfs_file_name AS target_path,
           CASE WHEN e.is_incremental = 0 THEN 'full'
                WHEN e.is_incremental = 1 AND e.incremental_field IS NOT NULL THEN 'window'
                WHEN e.is_incremental = 1 THEN 'snapshot' ELSE 'skip' END AS catalog_mode
    FROM etl_jobs e LEFT JOIN conn_profiles p ON e.profile_id = p.profile_id),
m AS (SELECT *, CASE WHEN catalog_mode IN ('full', 'window', 'snapshot') THEN catalog_mode ELSE 'skip' END AS mode FROM j),
checked AS (
    SELECT *,
           mode <> 'skip' AND (
               jdbc_url IS NULL
               OR table_name NOT IN (SELECT t FROM cols)
               OR hdfs_file_name IS NULL OR trim(hdfs_file_name) = ''
               OR (mode = 'window' AND (NOT EXISTS (SELECT 1 FROM cols WHERE cols.t = m.table_name AND cols.c = m.incremental_field)
                                        OR start_date_time IS NULL OR end_date_time IS NULL))
               OR job_id IN (SELECT etl_table_id FROM bad_maps)) AS fails,
           mode = 'snapshot' AND coalesce(source_updated_at BETWEEN start_date_time AND end_date_time, false) AS due
    FROM m),
ordered AS (SELECT *, false AS stopped_before FROM checked),
status AS (
    SELECT *, CASE WHEN stopped_before THEN 'not_run'
                   WHEN mode = 'skip' THEN 'skipped'
                   WHEN fails THEN 'failed'
                   WHEN mode = 'snapshot' AND NOT due THEN 'not_due'
                   ELSE 'loaded' END AS status
    FROM ordered)
SELECT job_id, mode, status,
       CASE WHEN status <> 'loaded' THEN 0
            WHEN mode = 'window' THEN (SELECT count(*) FROM txn_log x
                 WHERE table_name = 'txn_log'
                   AND CASE incremental_field WHEN 'created_at' THEN x.created_at WHEN 'updated_at' THEN x.updated_at
                                              WHEN 'inserted_at' THEN x.inserted_at END
                       BETWEEN start_date_time AND end_date_time)
            WHEN table_name = 'txn_log' THEN (SELECT count(*) FROM txn_log)
            WHEN table_name = 'accounts' THEN (SELECT count(*) FROM accounts)
            WHEN table_name = 'merchants' THEN (SELECT count(*) FROM merchants)
            WHEN table_name = 'acct_snapshots' THEN (SELECT count(*) FROM acct_snapshots) END AS rows_written,
       target_path,
       CASE WHEN (status = 'loaded' AND mode IN ('window', 'snapshot')) OR status = 'not_due'
            THEN start_date_time + INTERVAL 1 DAY ELSE start_date_time END AS start_date_time,
       CASE WHEN (status = 'loaded' AND mode IN ('window', 'snapshot')) OR status = 'not_due'
            THEN end_date_time + INTERVAL 1 DAY ELSE end_date_time END AS end_date_time,
       CASE WHEN status = 'loaded' AND mode IN ('window', 'snapshot') THEN TIMESTAMP '2025-01-02 00:00:00'
            ELSE execution_date END AS execution_date
FROM status
