-- Unusable or conflicting mapping rows, one row per (map_id, problem).
WITH cols AS (
    SELECT table_name AS t, lower(column_name) AS c FROM information_schema.columns
    WHERE table_name IN ('txn_log', 'accounts', 'merchants', 'acct_snapshots')),
m AS (
    SELECT f.map_id, f.etl_table_id, f.destination_field, lower(trim(f.source_field)) AS src,
           j.job_id IS NOT NULL AS is_job, j.table_name
    FROM field_maps f LEFT JOIN etl_jobs j ON f.etl_table_id = j.job_id)
SELECT map_id, etl_table_id, 'unknown_job' AS problem FROM m WHERE NOT is_job
UNION ALL
SELECT map_id, etl_table_id, 'unknown_source' FROM m
WHERE is_job AND table_name IN (SELECT t FROM cols)
  AND NOT EXISTS (SELECT 1 FROM cols WHERE cols.t = m.table_name AND cols.c = m.src)
UNION ALL
SELECT a.map_id, a.etl_table_id, 'duplicate_destination' FROM m a
WHERE a.is_job AND EXISTS (SELECT 1 FROM m b WHERE b.etl_table_id = a.etl_table_id
                                              AND b.destination_field = a.destination_field AND b.map_id <> a.map_id)
UNION ALL
SELECT a.map_id, a.etl_table_id, 'repeated_pair' FROM m a
WHERE a.is_job AND EXISTS (SELECT 1 FROM m b WHERE b.etl_table_id = a.etl_table_id AND b.src = a.src
                                              AND b.destination_field = a.destination_field AND b.map_id <> a.map_id)
