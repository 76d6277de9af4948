-- Rows occurring more than once, with their count.
SELECT *, count(*) AS copies FROM txn_log GROUP BY ALL HAVING count(*) >= 2
