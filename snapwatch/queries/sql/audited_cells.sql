-- The differing cells of every audit, from all pairs of rows with one ingredient key.
-- uses: shared_rows
WITH chosen AS (
    SELECT * FROM shared_rows
    QUALIFY bool_or(unmatched) OVER (PARTITION BY audit, api_number) AND differs
), pairs AS (
    SELECT coalesce(o.audit, n.audit) AS audit,
           coalesce(o.audit_age, n.audit_age) AS audit_age,
           coalesce(o.api_number, n.api_number) AS api_number,
           coalesce(o.upload_key, n.upload_key) AS upload_key,
           coalesce(o.ingredient_key, n.ingredient_key) AS ingredient_key,
           o.cells AS old_cells, n.cells AS new_cells,
           CASE WHEN n.audit IS NULL THEN 'left_only'
                WHEN o.audit IS NULL THEN 'right_only' ELSE 'both' END AS side
    FROM (SELECT * FROM chosen WHERE NOT is_new) o
    FULL JOIN (SELECT * FROM chosen WHERE is_new) n
      ON o.audit = n.audit AND o.api_number = n.api_number AND o.upload_key = n.upload_key
     AND o.ingredient_key IS NOT DISTINCT FROM n.ingredient_key
)
SELECT audit, audit_age, api_number, upload_key, ingredient_key, field,
       old_cells[i] AS old_value, new_cells[i] AS new_value, side,
       list_contains(${header_names}, field) AS is_header
FROM pairs, unnest(${data_names}) WITH ORDINALITY AS fields(field, i)
WHERE field <> 'ingredient_key' AND (side <> 'both' OR old_cells[i] IS DISTINCT FROM new_cells[i])
