-- Chosen columns of one merchant's June rows.
SELECT txn_id, account_id, amount, created_at FROM txn_log
WHERE merchant_id = 9007
  AND created_at BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-06-30 23:59:59.999999'
