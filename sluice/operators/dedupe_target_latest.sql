-- Latest version per transaction.
SELECT txn_id, account_id, merchant_id, amount, currency, status, channel, created_at, updated_at, inserted_at, memo FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY
      updated_at DESC NULLS LAST, inserted_at DESC NULLS LAST, account_id DESC NULLS LAST,
      merchant_id DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST,
      channel DESC NULLS LAST, created_at DESC NULLS LAST, memo DESC NULLS LAST) AS rn
    FROM txn_log) WHERE rn = 1
