-- Rows in each txn_log window job's current window.
SELECT j.job_id,
       (SELECT count(*) FROM txn_log t
        WHERE CASE j.incremental_field WHEN 'created_at' THEN t.created_at WHEN 'updated_at' THEN t.updated_at WHEN 'inserted_at' THEN t.inserted_at END BETWEEN j.start_date_time AND j.end_date_time) AS rows
FROM etl_jobs j
WHERE j.is_incremental = 1 AND j.table_name = 'txn_log'
  AND j.incremental_field IN ('txn_id', 'account_id', 'merchant_id', 'amount', 'currency', 'status', 'channel',
                              'created_at', 'updated_at', 'inserted_at', 'memo')
  AND j.start_date_time IS NOT NULL AND j.end_date_time IS NOT NULL
