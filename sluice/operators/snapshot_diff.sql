-- Accounts inserted, deleted or changed between the November and December copies.
WITH o AS (SELECT DISTINCT * EXCLUDE (snapshot_at) FROM acct_snapshots WHERE snapshot_at = TIMESTAMP '2024-11-01 02:00:00'),
n AS (SELECT DISTINCT * EXCLUDE (snapshot_at) FROM acct_snapshots WHERE snapshot_at = TIMESTAMP '2024-12-01 02:00:00')
SELECT coalesce(o.account_id, n.account_id) AS account_id,
       CASE WHEN o.account_id IS NULL THEN 'insert' WHEN n.account_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.balance AS old_balance, n.balance AS new_balance, o.status AS old_status, n.status AS new_status
FROM o FULL OUTER JOIN n ON o.account_id = n.account_id
WHERE o.account_id IS NULL OR n.account_id IS NULL OR o.holder_name IS DISTINCT FROM n.holder_name OR o.email IS DISTINCT FROM n.email OR o.country IS DISTINCT FROM n.country OR o.kyc_level IS DISTINCT FROM n.kyc_level OR o.balance IS DISTINCT FROM n.balance OR o.status IS DISTINCT FROM n.status OR o.opened_at IS DISTINCT FROM n.opened_at OR o.updated_at IS DISTINCT FROM n.updated_at
