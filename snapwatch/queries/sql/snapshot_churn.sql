-- uses: snapshot_dates, transitions
SELECT snapshot_date, previous_date,
       count(*) FILTER (status = 'added') AS n_added,
       count(*) FILTER (status = 'removed') AS n_removed,
       count(*) FILTER (status = 'edited') AS n_changed,
       count(*) FILTER (status = 'unchanged') AS n_unchanged,
       count(*) FILTER (status = 'unchanged' AND shifted) AS n_shifted
FROM snapshot_dates LEFT JOIN transitions USING (snapshot_date)
WHERE previous_date IS NOT NULL
GROUP BY ALL
