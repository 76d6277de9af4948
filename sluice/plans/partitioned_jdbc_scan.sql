-- The whole source table, however it is split.
SELECT * FROM txn_log
