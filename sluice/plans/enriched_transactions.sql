-- The latest version of each transaction with its merchant and the account's last copy taken before it.
WITH latest AS (
    SELECT * FROM txn_log
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY updated_at DESC NULLS LAST, inserted_at DESC, account_id DESC NULLS LAST,
        merchant_id DESC, amount DESC NULLS LAST, currency DESC, status DESC, channel DESC NULLS LAST, created_at DESC NULLS LAST, memo DESC NULLS LAST) = 1),
states AS (SELECT DISTINCT account_id, snapshot_at, country, status, kyc_level FROM acct_snapshots)
SELECT l.txn_id, l.created_at, l.amount, upper(trim(l.currency)) AS currency, lower(trim(l.status)) AS status, l.merchant_id,
       m.merchant_name, m.category AS merchant_category, l.account_id, s.country AS account_country, s.status AS account_status, s.kyc_level
FROM latest l LEFT JOIN merchants m ON l.merchant_id = m.merchant_id
LEFT JOIN states s ON s.account_id = l.account_id AND s.snapshot_at =
    (SELECT max(x.snapshot_at) FROM states x WHERE x.account_id = l.account_id AND x.snapshot_at <= l.created_at)
