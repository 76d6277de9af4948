-- Rows, accounts and repeated rows per appended copy.
WITH d AS (SELECT snapshot_at, count(*) AS n FROM (SELECT DISTINCT * FROM acct_snapshots) GROUP BY snapshot_at)
SELECT s.snapshot_at, count(*) AS rows, count(DISTINCT s.account_id) AS accounts, count(*) - any_value(d.n) AS repeated_rows
FROM acct_snapshots s JOIN d USING (snapshot_at) GROUP BY s.snapshot_at
