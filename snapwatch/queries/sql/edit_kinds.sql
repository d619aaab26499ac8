-- uses: plain_edits
WITH forms AS (
    SELECT *,
           [translate(replace(v, ' ', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                      'abcdefghijklmnopqrstuvwxyz') FOR v IN [old_value, new_value]] AS squeezed,
           [CASE WHEN regexp_full_match(v, '-?0+([.]0+)?') THEN ['zero']
                 WHEN regexp_full_match(v, '-?[0-9]+([.][0-9]+)?')
                 THEN [(v LIKE '-%')::VARCHAR, ltrim(split_part(v, '.', 1), '-0'),
                       rtrim(split_part(v, '.', 2), '0')]
            END FOR v IN [old_value, new_value]] AS numbers
    FROM plain_edits WHERE age = 1
)
SELECT field,
       CASE WHEN concat(old_value, new_value) = '' THEN 'null_blank'
            WHEN coalesce(new_value, '') = '' THEN 'erased'
            WHEN coalesce(old_value, '') = '' THEN 'filled'
            WHEN squeezed[1] = squeezed[2] THEN 'spacing_or_case'
            WHEN numbers[1] = numbers[2] THEN 'number_format' ELSE 'value' END AS kind,
       count(*) AS n_cells, count(DISTINCT (api_number, upload_key)) AS n_disclosures
FROM forms GROUP BY ALL
