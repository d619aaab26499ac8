-- uses: keyed_rows
WITH counted AS (
    SELECT api_number, upload_key, field, cells[i] AS value, count(*) AS n
    FROM keyed_rows, unnest(${header_names}) WITH ORDINALITY AS fields(field, i)
    WHERE age = 1 GROUP BY ALL
)
SELECT api_number, upload_key, field, count(*) AS n_values,
       first(value ORDER BY n DESC, value NULLS LAST) AS main_value,
       (sum(n) - max(n))::BIGINT AS n_other_rows
FROM counted GROUP BY ALL HAVING count(*) > 1
