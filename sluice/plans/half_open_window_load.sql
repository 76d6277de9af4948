-- One row per (row, half-open daily window holding it), 30 windows.
SELECT t.*, CAST(r.w AS INTEGER) AS window_no FROM txn_log t JOIN range(30) r(w)
  ON t.created_at >= TIMESTAMP '2024-06-01 00:00:00' + to_days(CAST(r.w AS INTEGER))
 AND t.created_at < TIMESTAMP '2024-06-02 00:00:00' + to_days(CAST(r.w AS INTEGER))
