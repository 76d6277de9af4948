-- Every run of jobs 101, 104, 105 until their window end reaches 2025-01-02, with rows per run.
WITH jobs AS (
    SELECT job_id, incremental_field AS f, start_date_time AS s, end_date_time AS e
    FROM etl_jobs WHERE job_id IN (101, 104, 105)),
runs AS (
    SELECT job_id, f, w, s + to_days(CAST(w AS INTEGER)) AS ws, e + to_days(CAST(w AS INTEGER)) AS we
    FROM jobs, range(0, 1000) r(w)
    WHERE e + to_days(CAST(w AS INTEGER)) < TIMESTAMP '2025-01-02 00:00:00')
SELECT r.job_id, CAST(r.w + 1 AS INTEGER) AS run_no, r.ws AS window_start, r.we AS window_end,
       (SELECT count(*) FROM txn_log t WHERE CASE r.f WHEN 'created_at' THEN t.created_at WHEN 'updated_at' THEN t.updated_at WHEN 'inserted_at' THEN t.inserted_at END BETWEEN r.ws AND r.we) AS rows_written
FROM runs r
