-- txn_log narrowed to job 106's mapped source columns.
SELECT txn_id, created_at, account_id, amount, merchant_id FROM txn_log
