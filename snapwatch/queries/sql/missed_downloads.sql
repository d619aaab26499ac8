WITH expected AS (
    SELECT feed, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS arrival_date
    FROM (SELECT feed, min(arrival_date) AS first_day, max(max(arrival_date)) OVER () AS last_day
          FROM arrival_log GROUP BY feed)
), missed AS (
    SELECT feed, arrival_date, count(arrival_id) AS n_attempts,
           arrival_date
               - (row_number() OVER (PARTITION BY feed ORDER BY arrival_date))::INTEGER AS run
    FROM expected LEFT JOIN arrival_log USING (feed, arrival_date)
    GROUP BY feed, arrival_date HAVING NOT bool_or(n_bytes IS NOT NULL AND digest IS NOT NULL)
)
SELECT feed, min(arrival_date) AS first_day, max(arrival_date) AS last_day, count(*) AS n_days,
       count(*) FILTER (dayofweek(arrival_date) = 6) AS n_saturdays,
       sum(n_attempts)::BIGINT AS n_failed
FROM missed GROUP BY feed, run
