-- Job 106's window rows through its mapping.
SELECT t.txn_id AS id, t.created_at AS event_time, t.account_id AS acct, t.amount AS amt, t.merchant_id AS merchant
FROM txn_log t, etl_jobs j
WHERE j.job_id = 106 AND t.created_at BETWEEN j.start_date_time AND j.end_date_time
