-- uses: dated_rows
WITH marked AS (SELECT *, age <= 2 OR dayofweek(snapshot_date) = 6 AS kept FROM dated_rows)
SELECT snapshot_date, kept, count(*) AS n_rows,
       count(DISTINCT whole_row) FILTER (NOT survives) AS n_rows_lost
FROM (SELECT *, bool_or(kept) OVER (PARTITION BY whole_row) AS survives FROM marked)
GROUP BY ALL
