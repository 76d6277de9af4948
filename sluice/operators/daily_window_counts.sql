-- Load volume per business day.
SELECT CAST(created_at AS DATE) AS day, count(*) AS rows, count(DISTINCT txn_id) AS distinct_txn,
       count(*) FILTER (WHERE created_at = CAST(CAST(created_at AS DATE) AS TIMESTAMP)) AS midnight_rows,
       count(*) FILTER (WHERE inserted_at > created_at + INTERVAL 2 HOUR) AS late_rows
FROM txn_log WHERE created_at IS NOT NULL GROUP BY 1
