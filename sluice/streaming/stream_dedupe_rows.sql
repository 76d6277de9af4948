-- Each distinct row once.
SELECT DISTINCT * FROM txn_log
