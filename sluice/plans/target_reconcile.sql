WITH w AS (SELECT job_id, window_start, window_end FROM target_writes UNION SELECT job_id, window_start, window_end FROM target_rows),
ok AS (SELECT job_id, window_start, window_end, sum(coalesce(rows_written, 0)) AS logged, max(started_at) AS last_start
       FROM target_writes WHERE lower(trim(status)) = 'ok' GROUP BY ALL),
held AS (SELECT job_id, window_start, window_end, count(*) AS n FROM target_rows GROUP BY ALL),
j AS (SELECT job_id, incremental_field AS f FROM etl_jobs WHERE table_name = 'txn_log' AND incremental_field IN ('created_at', 'updated_at', 'inserted_at')),
src AS (SELECT ok.job_id, ok.window_start, ok.window_end, count(*) AS n FROM ok JOIN j USING (job_id) JOIN txn_log x
        ON CASE j.f WHEN 'created_at' THEN x.created_at WHEN 'updated_at' THEN x.updated_at ELSE x.inserted_at END BETWEEN ok.window_start AND ok.window_end
        AND x.inserted_at <= ok.last_start GROUP BY ALL),
r AS (SELECT w.*, CAST(coalesce(logged, 0) AS BIGINT) AS logged_rows, CASE WHEN j.f IS NOT NULL THEN coalesce(src.n, 0) END AS source_rows, coalesce(held.n, 0) AS target_rows
      FROM w LEFT JOIN j USING (job_id) LEFT JOIN ok USING (job_id, window_start, window_end)
      LEFT JOIN held USING (job_id, window_start, window_end) LEFT JOIN src USING (job_id, window_start, window_end))
SELECT *, target_rows < logged_rows OR coalesce(target_rows < source_rows, false) AS lost FROM r
