-- Logged rows per ok run against the rows the source held when the run started.
WITH j AS (SELECT job_id, incremental_field AS f FROM etl_jobs
      WHERE table_name = 'txn_log'
        AND incremental_field IN ('txn_id', 'account_id', 'merchant_id', 'amount', 'currency', 'status', 'channel',
                                  'created_at', 'updated_at', 'inserted_at', 'memo')),
t AS (SELECT *, lower(trim(status)) AS st FROM (SELECT DISTINCT * FROM load_runs)),
ok AS (SELECT * FROM t WHERE st = 'ok')
SELECT ok.run_id, ok.job_id, ok.rows_written, c.n AS rows_in_source, ok.rows_written - c.n AS difference
FROM ok JOIN j USING (job_id),
LATERAL (SELECT count(*) AS n FROM txn_log x
         WHERE CASE j.f WHEN 'created_at' THEN x.created_at WHEN 'updated_at' THEN x.updated_at WHEN 'inserted_at' THEN x.inserted_at END BETWEEN ok.window_start AND ok.window_end
           AND x.inserted_at <= ok.started_at) c
