-- The ten merchants with the most rows, and their share.
SELECT CAST(row_number() OVER (ORDER BY rows DESC, merchant_id) AS INTEGER) AS rank, merchant_id, rows,
       rows / CAST((SELECT count(*) FROM txn_log) AS DOUBLE) AS share
FROM (SELECT merchant_id, count(*) AS rows FROM txn_log GROUP BY merchant_id)
ORDER BY rows DESC, merchant_id LIMIT 10
