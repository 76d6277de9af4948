-- The whole source table.
SELECT * FROM txn_log
