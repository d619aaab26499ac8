-- The distinct events, each with the sorted names in its field list.
SELECT *, list_sort(list_distinct(
           [trim(piece, ' ') FOR piece IN string_split(coalesce(fields_changed, ''), ';')
            IF trim(piece, ' ') <> ''])) AS fields
FROM (SELECT DISTINCT * FROM change_history)
