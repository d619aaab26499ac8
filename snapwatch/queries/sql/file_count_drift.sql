-- uses: dated_rows
SELECT raw_filename, nullif(count(*) FILTER (age = 2), 0) AS n_old,
       count(*) FILTER (age = 1) AS n_new
FROM dated_rows WHERE raw_filename IS NOT NULL
GROUP BY raw_filename HAVING n_new > 0 AND n_old IS DISTINCT FROM n_new
