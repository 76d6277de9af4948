-- Daily arrival-watermark runs of job 104 up to 2 January 2025: rows arrived after one mark, up to the next.
WITH j AS (SELECT job_id, start_date_time AS w0 FROM etl_jobs WHERE job_id = 104),
runs AS (SELECT job_id, r.k, w0 + to_days(CAST(r.k - 1 AS INTEGER)) AS wf, w0 + to_days(CAST(r.k AS INTEGER)) AS wt
         FROM j, range(1, 5000) r(k) WHERE w0 + to_days(CAST(r.k AS INTEGER)) <= TIMESTAMP '2025-01-02')
SELECT runs.job_id, CAST(runs.k AS INTEGER) AS run_no, runs.wf AS watermark_from, runs.wt AS watermark_to,
       (SELECT count(*) FROM txn_log x WHERE x.inserted_at > runs.wf AND x.inserted_at <= runs.wt) AS rows_written
FROM runs
