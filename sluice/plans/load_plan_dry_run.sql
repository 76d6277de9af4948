-- Per catalog job: mode, problems, whether a run would load it and the rows it would write.
WITH cols AS (
    SELECT table_name AS t, column_name AS c FROM information_schema.columns
    WHERE table_name IN ('txn_log', 'accounts', 'merchants', 'acct_snapshots')),
j AS (SELECT e.*, p.jdbc_url, e.location || e.hdfs_file_name AS path
      FROM etl_jobs e LEFT JOIN conn_profiles p ON e.profile_id = p.profile_id),
known AS (SELECT * FROM j WHERE is_incremental IN (0, 1)),
m AS (SELECT f.map_id, f.etl_table_id, f.destination_field, lower(trim(f.source_field)) AS src, e.table_name
      FROM field_maps f JOIN etl_jobs e ON f.etl_table_id = e.job_id),
bad_maps AS (
    SELECT etl_table_id FROM m
    WHERE NOT EXISTS (SELECT 1 FROM cols WHERE cols.t = m.table_name AND lower(cols.c) = m.src)
    UNION
    SELECT a.etl_table_id FROM m a JOIN m b
      ON a.etl_table_id = b.etl_table_id AND a.destination_field = b.destination_field AND a.map_id <> b.map_id),
probs AS (
    SELECT job_id, 'unknown_mode' AS problem FROM j WHERE is_incremental IS NULL OR is_incremental NOT IN (0, 1)
    UNION ALL SELECT job_id, 'missing_profile' FROM known WHERE jdbc_url IS NULL
    UNION ALL SELECT job_id, 'missing_table' FROM known WHERE table_name NOT IN (SELECT t FROM cols)
    UNION ALL SELECT job_id, 'missing_cursor' FROM known k
      WHERE is_incremental = 1 AND incremental_field IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM cols WHERE cols.t = k.table_name AND cols.c = k.incremental_field)
    UNION ALL SELECT job_id, 'null_bound' FROM known WHERE is_incremental = 1 AND (start_date_time IS NULL OR end_date_time IS NULL)
    UNION ALL SELECT job_id, 'reversed_window' FROM known WHERE is_incremental = 1 AND start_date_time > end_date_time
    UNION ALL SELECT job_id, 'empty_target' FROM known WHERE hdfs_file_name IS NULL OR trim(hdfs_file_name) = ''
    UNION ALL SELECT a.job_id, 'shared_target' FROM known a
      WHERE EXISTS (SELECT 1 FROM known b WHERE b.path = a.path AND b.job_id <> a.job_id)
    UNION ALL SELECT job_id, 'bad_mapping' FROM known WHERE job_id IN (SELECT etl_table_id FROM bad_maps)),
pj AS (SELECT job_id, list(DISTINCT problem ORDER BY problem) AS problems FROM probs GROUP BY job_id),
w AS (
    SELECT j.*, coalesce(pj.problems, []) AS problems,
           CASE WHEN is_incremental = 0 THEN 'full'
                WHEN is_incremental = 1 AND incremental_field IS NOT NULL THEN 'window'
                WHEN is_incremental = 1 THEN 'snapshot' ELSE 'skip' END AS mode
    FROM j LEFT JOIN pj USING (job_id)),
d AS (
    SELECT *, mode <> 'skip' AND len(list_filter(problems, lambda x: x NOT IN ('shared_target', 'reversed_window'))) = 0
              AND location IS NOT NULL
              AND (mode <> 'snapshot' OR coalesce(source_updated_at BETWEEN start_date_time AND end_date_time, false))
              AS would_load
    FROM w)
SELECT job_id, mode, problems, would_load,
       CASE WHEN NOT would_load THEN 0
            WHEN mode = 'window' THEN (SELECT count(*) FROM txn_log x
                 WHERE table_name = 'txn_log'
                   AND CASE incremental_field WHEN 'created_at' THEN x.created_at WHEN 'updated_at' THEN x.updated_at
                                              WHEN 'inserted_at' THEN x.inserted_at END
                       BETWEEN start_date_time AND end_date_time)
            WHEN table_name = 'txn_log' THEN (SELECT count(*) FROM txn_log)
            WHEN table_name = 'accounts' THEN (SELECT count(*) FROM accounts)
            WHEN table_name = 'merchants' THEN (SELECT count(*) FROM merchants)
            WHEN table_name = 'acct_snapshots' THEN (SELECT count(*) FROM acct_snapshots) END AS rows_to_write,
       path AS target_path, start_date_time AS window_start, end_date_time AS window_end
FROM d
