-- Whole rows job 101's ok runs missed because they arrived after the run that loaded their window.
WITH ok AS (SELECT DISTINCT run_id, window_start, window_end, started_at
            FROM (SELECT DISTINCT * FROM load_runs) WHERE job_id = 101 AND lower(trim(status)) = 'ok'),
span AS (SELECT min(window_start) AS lo, max(window_end) AS hi FROM ok)
SELECT t.* FROM txn_log t, span
WHERE t.created_at BETWEEN span.lo AND span.hi
  AND EXISTS (SELECT 1 FROM ok WHERE t.created_at BETWEEN ok.window_start AND ok.window_end)
  AND NOT EXISTS (SELECT 1 FROM ok WHERE t.created_at BETWEEN ok.window_start AND ok.window_end
                                     AND t.inserted_at <= ok.started_at)
