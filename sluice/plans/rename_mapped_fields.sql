-- txn_log through job 114's mapping, which swaps status and channel.
SELECT txn_id, status AS channel, channel AS status, amount, created_at FROM txn_log
