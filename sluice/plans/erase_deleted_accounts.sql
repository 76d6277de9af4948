-- Target rows of accounts that were not deleted at the source.
SELECT job_id, window_start, window_end, txn_id, account_id, amount, status, created_at
FROM target_rows
WHERE account_id IS NULL
   OR account_id NOT IN (
        SELECT account_id FROM acct_snapshots WHERE account_id IS NOT NULL
        EXCEPT
        SELECT account_id FROM accounts)
