-- uses: downloads
WITH runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY feed, passes ORDER BY step) AS run,
           lead(arrival_date) OVER (PARTITION BY feed ORDER BY step) AS following_date
    FROM downloads
)
SELECT arg_min(arrival_id, step) AS first_arrival_id, feed, min(arrival_date) AS first_date,
       max(arrival_date) AS last_date, count(*) AS n_rejected, count(DISTINCT digest) AS n_digests,
       min(bar) AS blocking_bytes, last(following_date ORDER BY step) AS ended_on
FROM runs WHERE NOT passes GROUP BY feed, run
