WITH cells AS (
    SELECT snapshot_date, unnest(${data_names}) AS field, unnest([${data_columns}]) AS value
    FROM snapshot_rows
), profiles AS (
    SELECT snapshot_date, field, count(*) AS n_rows,
           count(*) FILTER (value IS NULL) AS n_null, count(*) FILTER (value = '') AS n_blank,
           count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS n_padded,
           max(length(value)) AS max_length
    FROM cells GROUP BY ALL
)
SELECT *, n_null + n_blank - lag(n_null + n_blank) OVER earlier AS missing_change
FROM profiles
WINDOW earlier AS (PARTITION BY field ORDER BY snapshot_date)
