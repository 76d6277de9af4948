-- Days departing from the preceding four weeks by more than three standard deviations.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) g(d)),
c AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS n FROM txn_log WHERE created_at IS NOT NULL GROUP BY 1),
d AS (SELECT days.day, CAST(coalesce(c.n, 0) AS BIGINT) AS rows FROM days LEFT JOIN c USING (day)),
w AS (SELECT day, rows, avg(rows) OVER win AS trailing_mean, stddev_pop(rows) OVER win AS trailing_std
      FROM d WINDOW win AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, rows, trailing_mean, trailing_std, abs(rows - trailing_mean) > 3 * trailing_std AS flagged
FROM w WHERE day >= DATE '2024-01-29'
