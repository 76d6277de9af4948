WITH best AS (
    SELECT * FROM txn_log
    QUALIFY row_number() OVER (PARTITION BY txn_id, account_id, amount, status, created_at ORDER BY updated_at DESC NULLS LAST, inserted_at DESC,
        merchant_id DESC, currency DESC, channel DESC NULLS LAST, memo DESC NULLS LAST) = 1)
SELECT r.*, b.merchant_id, b.currency, b.channel, b.memo FROM target_rows r LEFT JOIN best b
ON r.txn_id = b.txn_id AND r.account_id IS NOT DISTINCT FROM b.account_id AND r.amount IS NOT DISTINCT FROM b.amount
AND r.status = b.status AND r.created_at IS NOT DISTINCT FROM b.created_at
