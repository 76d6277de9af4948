-- Rows missing the cursor, amount or account, once per reason.
SELECT *, 'null_cursor' AS reason FROM txn_log WHERE created_at IS NULL
UNION ALL SELECT *, 'null_amount' FROM txn_log WHERE amount IS NULL
UNION ALL SELECT *, 'null_account' FROM txn_log WHERE account_id IS NULL
