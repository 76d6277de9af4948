-- The 20 accounts with the smallest id, ranked.
SELECT CAST(row_number() OVER (ORDER BY account_id) AS INTEGER) AS rank, * FROM accounts ORDER BY account_id LIMIT 20
