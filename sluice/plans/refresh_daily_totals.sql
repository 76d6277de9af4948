-- Totals built at once from every transaction's latest version.
WITH latest AS (
    SELECT * FROM txn_log
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY updated_at DESC NULLS LAST, inserted_at DESC, account_id DESC NULLS LAST,
        merchant_id DESC, amount DESC NULLS LAST, currency DESC, status DESC, channel DESC NULLS LAST, created_at DESC NULLS LAST, memo DESC NULLS LAST) = 1)
SELECT CAST(created_at AS DATE) AS day, merchant_id, upper(trim(currency)) AS currency, lower(trim(status)) AS status,
       count(*) AS transactions, CAST(sum(coalesce(amount, 0)) AS DECIMAL(28, 2)) AS total_amount
FROM latest GROUP BY ALL
