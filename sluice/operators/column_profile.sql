-- NULLs and distinct values per txn_log column.
SELECT 'txn_id' AS column_name, count(*) - count(txn_id) AS nulls, count(DISTINCT txn_id) AS distinct_values FROM txn_log
UNION ALL
SELECT 'account_id' AS column_name, count(*) - count(account_id) AS nulls, count(DISTINCT account_id) AS distinct_values FROM txn_log
UNION ALL
SELECT 'merchant_id' AS column_name, count(*) - count(merchant_id) AS nulls, count(DISTINCT merchant_id) AS distinct_values FROM txn_log
UNION ALL
SELECT 'amount' AS column_name, count(*) - count(amount) AS nulls, count(DISTINCT amount) AS distinct_values FROM txn_log
UNION ALL
SELECT 'currency' AS column_name, count(*) - count(currency) AS nulls, count(DISTINCT currency) AS distinct_values FROM txn_log
UNION ALL
SELECT 'status' AS column_name, count(*) - count(status) AS nulls, count(DISTINCT status) AS distinct_values FROM txn_log
UNION ALL
SELECT 'channel' AS column_name, count(*) - count(channel) AS nulls, count(DISTINCT channel) AS distinct_values FROM txn_log
UNION ALL
SELECT 'created_at' AS column_name, count(*) - count(created_at) AS nulls, count(DISTINCT created_at) AS distinct_values FROM txn_log
UNION ALL
SELECT 'updated_at' AS column_name, count(*) - count(updated_at) AS nulls, count(DISTINCT updated_at) AS distinct_values FROM txn_log
UNION ALL
SELECT 'inserted_at' AS column_name, count(*) - count(inserted_at) AS nulls, count(DISTINCT inserted_at) AS distinct_values FROM txn_log
UNION ALL
SELECT 'memo' AS column_name, count(*) - count(memo) AS nulls, count(DISTINCT memo) AS distinct_values FROM txn_log
