-- Each snapshot's date with its neighbours. The latest has age 1.
SELECT snapshot_date,
       row_number() OVER (ORDER BY snapshot_date DESC) AS age,
       lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
       lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
FROM (SELECT DISTINCT snapshot_date FROM snapshot_rows)
