-- Rows that arrived more than two hours after their business time.
SELECT txn_id, merchant_id, created_at, inserted_at, date_diff('microsecond', created_at, inserted_at) / 1e6 AS lag_seconds
FROM txn_log WHERE created_at IS NOT NULL AND inserted_at > created_at + INTERVAL 2 HOUR
