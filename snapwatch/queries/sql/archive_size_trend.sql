-- uses: downloads
WITH points AS (
    SELECT *, arrival_date - max(arrival_date) OVER (PARTITION BY feed) - 1 AS x
    FROM downloads WHERE passes
)
SELECT feed, count(*) AS n_points, regr_slope(n_bytes, x) AS bytes_per_day,
       max(arrival_date) + 1 AS next_date, regr_intercept(n_bytes, x) AS expected_bytes
FROM points GROUP BY feed HAVING count(DISTINCT arrival_date) > 1
