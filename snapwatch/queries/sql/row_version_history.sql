-- uses: dated_rows
WITH counted AS (
    SELECT ${data_columns}, whole_row, snapshot_date, next_date, age, count(*) AS n_copies
    FROM dated_rows GROUP BY ALL
), runs AS (
    SELECT *, age - row_number() OVER (PARTITION BY whole_row, n_copies ORDER BY age) AS run
    FROM counted
)
SELECT ${data_columns}, min(snapshot_date) AS valid_from,
       CASE WHEN min(age) > 1 THEN max(next_date) END AS valid_to, n_copies
FROM runs GROUP BY ${data_columns}, n_copies, run
