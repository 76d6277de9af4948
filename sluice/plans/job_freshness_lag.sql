-- Hours and whole days each incremental job's window end lags 2025-01-02.
SELECT job_id, end_date_time,
       date_diff('microsecond', end_date_time, TIMESTAMP '2025-01-02 00:00:00') / 3600e6 AS lag_hours,
       CAST(floor(date_diff('microsecond', end_date_time, TIMESTAMP '2025-01-02 00:00:00') / 3600e6 / 24) AS BIGINT) AS days_behind
FROM etl_jobs WHERE is_incremental = 1 AND end_date_time IS NOT NULL
