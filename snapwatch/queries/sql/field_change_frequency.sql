-- uses: past_events, valid_dates
WITH edits AS (
    SELECT *, new_date[:7] AS month, count(*) OVER (PARTITION BY new_date[:7]) AS n_in_month
    FROM past_events JOIN valid_dates ON text = new_date
    WHERE type_of_diff = 'changes within disclosure'
)
SELECT month, field, count(*) AS n_events, count(DISTINCT api_number) AS n_wells,
       count(*) / n_in_month AS share
FROM edits, unnest(fields) AS named(field)
GROUP BY month, field, n_in_month
