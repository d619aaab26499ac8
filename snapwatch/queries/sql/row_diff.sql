-- uses: shared_rows
SELECT ${data_columns},
       CASE WHEN bool_and(is_new) THEN 'right_only'
            WHEN bool_or(is_new) THEN 'both' ELSE 'left_only' END AS side,
       count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
FROM shared_rows WHERE audit_age = 1
GROUP BY ALL
