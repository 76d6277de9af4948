SELECT 'account' AS reference, account_id AS key, count(*) AS rows, min(inserted_at) AS first_inserted_at, max(inserted_at) AS last_inserted_at,
       account_id IN (SELECT account_id FROM acct_snapshots) AS seen_before
FROM txn_log WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts) GROUP BY account_id
UNION ALL
SELECT 'merchant', merchant_id, count(*), min(inserted_at), max(inserted_at), NULL
FROM txn_log WHERE merchant_id NOT IN (SELECT merchant_id FROM merchants) GROUP BY merchant_id
