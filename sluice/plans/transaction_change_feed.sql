WITH v AS (
    SELECT *, row_number() OVER w AS n, lag(account_id) OVER w AS a, lag(merchant_id) OVER w AS m, lag(amount) OVER w AS x, lag(currency) OVER w AS c,
           lag(status) OVER w AS s, lag(channel) OVER w AS h, lag(created_at) OVER w AS t, lag(memo) OVER w AS o
    FROM (SELECT DISTINCT * FROM txn_log)
    WINDOW w AS (PARTITION BY txn_id ORDER BY inserted_at, account_id NULLS FIRST, merchant_id, amount NULLS FIRST, currency, status,
                 channel NULLS FIRST, created_at NULLS FIRST, updated_at NULLS FIRST, memo NULLS FIRST))
SELECT txn_id, account_id, merchant_id, amount, currency, status, channel, created_at, updated_at, inserted_at, memo,
       CAST(n AS INTEGER) AS version_no, CASE WHEN n = 1 THEN 'insert' ELSE 'update' END AS change,
       CASE WHEN n = 1 THEN [] ELSE list_filter([
           CASE WHEN account_id IS DISTINCT FROM a THEN 'account_id' END, CASE WHEN merchant_id IS DISTINCT FROM m THEN 'merchant_id' END,
           CASE WHEN amount IS DISTINCT FROM x THEN 'amount' END, CASE WHEN currency IS DISTINCT FROM c THEN 'currency' END,
           CASE WHEN status IS DISTINCT FROM s THEN 'status' END, CASE WHEN channel IS DISTINCT FROM h THEN 'channel' END,
           CASE WHEN created_at IS DISTINCT FROM t THEN 'created_at' END, CASE WHEN memo IS DISTINCT FROM o THEN 'memo' END], lambda e: e IS NOT NULL) END AS changed_columns
FROM v
