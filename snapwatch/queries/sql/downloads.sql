-- The successful attempts, numbered per feed, with the greatest size before each.
SELECT *, row_number() OVER earlier AS step, max(n_bytes) OVER earlier AS bar,
       coalesce(n_bytes >= max(n_bytes) OVER earlier, true) AS passes
FROM arrival_log WHERE n_bytes IS NOT NULL AND digest IS NOT NULL
WINDOW earlier AS (PARTITION BY feed ORDER BY arrival_date, arrival_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
