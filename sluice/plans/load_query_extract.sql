-- A window through computed columns.
SELECT txn_id, amount, upper(trim(currency)) AS currency_code, CAST(created_at AS DATE) AS created_date
FROM txn_log WHERE created_at BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-06-02 00:00:00'
