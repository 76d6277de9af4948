-- Source rows job 101's ok runs never loaded, with the reason.
WITH ok AS (SELECT DISTINCT run_id, window_start, window_end, started_at
            FROM (SELECT DISTINCT * FROM load_runs) WHERE job_id = 101 AND lower(trim(status)) = 'ok'),
span AS (SELECT min(window_start) AS lo, max(window_end) AS hi FROM ok)
SELECT txn_id, created_at, inserted_at, 'null_cursor' AS reason FROM txn_log WHERE created_at IS NULL
UNION ALL
SELECT t.txn_id, t.created_at, t.inserted_at,
       CASE WHEN NOT EXISTS (SELECT 1 FROM ok WHERE t.created_at BETWEEN ok.window_start AND ok.window_end)
            THEN 'no_window' ELSE 'arrived_late' END
FROM txn_log t, span
WHERE t.created_at BETWEEN span.lo AND span.hi
  AND NOT EXISTS (SELECT 1 FROM ok WHERE t.created_at BETWEEN ok.window_start AND ok.window_end
                                     AND t.inserted_at <= ok.started_at)
