-- On-time and dropped rows per business day with one day of allowed lateness.
SELECT CAST(created_at AS DATE) AS day,
       count(*) FILTER (WHERE inserted_at <= CAST(CAST(created_at AS DATE) AS TIMESTAMP) + INTERVAL 2 DAY) AS on_time_rows,
       count(*) FILTER (WHERE inserted_at > CAST(CAST(created_at AS DATE) AS TIMESTAMP) + INTERVAL 2 DAY) AS dropped_rows
FROM txn_log WHERE created_at IS NOT NULL GROUP BY 1
