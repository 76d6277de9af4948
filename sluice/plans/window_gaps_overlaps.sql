-- Gaps, overlaps and repeated loads between consecutive ok windows.
WITH t AS (SELECT *, lower(trim(status)) AS st FROM (SELECT DISTINCT * FROM load_runs)),
w AS (SELECT job_id, window_start, window_end, count(DISTINCT run_id) AS runs
      FROM t WHERE st = 'ok' GROUP BY job_id, window_start, window_end),
p AS (SELECT *, lag(window_end) OVER (PARTITION BY job_id ORDER BY window_start, window_end) AS prev_end FROM w)
SELECT job_id, 'gap' AS kind, prev_end AS from_ts, window_start AS to_ts, CAST(1 AS BIGINT) AS runs FROM p WHERE window_start > prev_end
UNION ALL
SELECT job_id, 'overlap', window_start, prev_end, 1 FROM p WHERE window_start < prev_end
UNION ALL
SELECT job_id, 'repeat', window_start, window_end, runs FROM w WHERE runs > 1
