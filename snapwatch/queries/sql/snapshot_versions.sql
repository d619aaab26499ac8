-- uses: dated_rows
SELECT if(age = 1, 'current', 'previous') AS role, snapshot_date, count(*) AS n_rows
FROM dated_rows WHERE age <= 2 GROUP BY ALL
