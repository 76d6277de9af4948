-- Job 101's mapped rows then job 111's, with all columns of both.
SELECT t.txn_id, t.account_id, t.merchant_id, t.amount, t.currency, t.status, t.created_at, t.memo AS note,
       CAST(NULL AS BIGINT) AS key, CAST(NULL AS TIMESTAMP) AS ts, CAST(NULL AS VARCHAR) AS stage,
       CAST(NULL AS DECIMAL(18, 2)) AS amount_copy
FROM txn_log t, etl_jobs j WHERE j.job_id = 101 AND t.created_at BETWEEN j.start_date_time AND j.end_date_time
UNION ALL
SELECT NULL, NULL, NULL, t.amount, NULL, NULL, NULL, NULL, t.txn_id, t.created_at, t.status, t.amount
FROM txn_log t, etl_jobs j WHERE j.job_id = 111 AND t.created_at BETWEEN j.start_date_time AND j.end_date_time
