-- Rows in the closed window on created_at.
SELECT * FROM txn_log
WHERE created_at BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-06-02 00:00:00'
