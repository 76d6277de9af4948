-- Rows that 30 closed daily windows load more than once.
SELECT txn_id, created_at, times_loaded FROM (
    SELECT t.txn_id, t.created_at,
           (SELECT CAST(count(*) AS INTEGER) FROM range(30) r(w)
            WHERE t.created_at BETWEEN TIMESTAMP '2024-06-01 00:00:00' + to_days(CAST(r.w AS INTEGER))
                                   AND TIMESTAMP '2024-06-02 00:00:00' + to_days(CAST(r.w AS INTEGER))) AS times_loaded
    FROM txn_log t) WHERE times_loaded >= 2
