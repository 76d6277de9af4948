-- Rows in job 101's window, each as often as in the source.
SELECT * FROM txn_log
WHERE created_at BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-06-02 00:00:00'
