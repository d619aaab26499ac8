-- The edited cells of ingredients that have exactly one distinct row on two consecutive dates.
-- uses: keyed_rows
WITH single AS (
    SELECT snapshot_date, age, api_number, upload_key, ingredient_key, any_value(cells) AS cells
    FROM keyed_rows WHERE ingredient_key IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT whole_row) = 1
), matched AS (
    SELECT b.snapshot_date, b.age, api_number, upload_key, ingredient_key,
           unnest(${data_names}) AS field,
           unnest(a.cells) AS old_value, unnest(b.cells) AS new_value
    FROM single a JOIN single b USING (api_number, upload_key, ingredient_key)
    WHERE a.age = b.age + 1
)
SELECT * FROM matched WHERE old_value IS DISTINCT FROM new_value
