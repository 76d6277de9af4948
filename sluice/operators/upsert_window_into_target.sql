-- The keyed target (versions arrived before June 10) merged with job 103's window.
WITH u AS (
    SELECT * FROM txn_log WHERE inserted_at < TIMESTAMP '2024-06-10 00:00:00'
    UNION ALL
    SELECT t.* FROM txn_log t, etl_jobs j
    WHERE j.job_id = 103 AND t.updated_at BETWEEN j.start_date_time AND j.end_date_time)
SELECT txn_id, account_id, merchant_id, amount, currency, status, channel, created_at, updated_at, inserted_at, memo FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY
      updated_at DESC NULLS LAST, inserted_at DESC NULLS LAST, account_id DESC NULLS LAST,
      merchant_id DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST,
      channel DESC NULLS LAST, created_at DESC NULLS LAST, memo DESC NULLS LAST) AS rn
    FROM u) WHERE rn = 1
