-- uses: dated_rows
SELECT raw_filename, count(*) AS n_old
FROM dated_rows WHERE raw_filename IS NOT NULL AND age <= 2
GROUP BY raw_filename HAVING min(age) = 2
