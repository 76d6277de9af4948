-- Validity intervals per account over the three copies and the current table.
WITH copies AS (
    SELECT DISTINCT snapshot_at AS copy_at, account_id, holder_name, email, country, kyc_level, balance, status, opened_at FROM acct_snapshots
    UNION ALL
    SELECT TIMESTAMP '2025-01-01 00:00:00', account_id, holder_name, email, country, kyc_level, balance, status, opened_at FROM accounts),
times AS (SELECT copy_at, CAST(row_number() OVER (ORDER BY copy_at) - 1 AS INTEGER) AS no FROM (SELECT DISTINCT copy_at FROM copies)),
c AS (SELECT copies.*, times.no FROM copies JOIN times USING (copy_at)),
f AS (SELECT *, CASE WHEN lag(no) OVER w IS NULL OR lag(no) OVER w <> no - 1 OR lag(holder_name) OVER w IS DISTINCT FROM holder_name OR lag(email) OVER w IS DISTINCT FROM email OR lag(country) OVER w IS DISTINCT FROM country OR lag(kyc_level) OVER w IS DISTINCT FROM kyc_level OR lag(balance) OVER w IS DISTINCT FROM balance OR lag(status) OVER w IS DISTINCT FROM status OR lag(opened_at) OVER w IS DISTINCT FROM opened_at
                THEN 1 ELSE 0 END AS start
      FROM c WINDOW w AS (PARTITION BY account_id ORDER BY no)),
g AS (SELECT *, sum(start) OVER (PARTITION BY account_id ORDER BY no ROWS UNBOUNDED PRECEDING) AS run FROM f),
r AS (SELECT account_id, run, min(no) AS first_no, max(no) AS last_no FROM g GROUP BY account_id, run)
SELECT r.account_id, t1.copy_at AS valid_from, t2.copy_at AS valid_to, g.balance, g.status, g.kyc_level
FROM r JOIN times t1 ON t1.no = r.first_no LEFT JOIN times t2 ON t2.no = r.last_no + 1
JOIN g ON g.account_id = r.account_id AND g.no = r.first_no
