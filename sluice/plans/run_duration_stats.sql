-- Run durations per job: count, min, median (position ceil(n/2)), max, total.
WITH d AS (SELECT job_id, run_id, date_diff('microsecond', started_at, finished_at) / 1e6 AS s
           FROM (SELECT DISTINCT * FROM load_runs) WHERE finished_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY s, run_id) AS pos,
             count(*) OVER (PARTITION BY job_id) AS n FROM d)
SELECT job_id, count(*) AS runs, min(s) AS min_seconds, max(CASE WHEN pos = ceil(n / 2.0) THEN s END) AS median_seconds,
       max(s) AS max_seconds, sum(s) AS total_seconds
FROM r GROUP BY job_id
