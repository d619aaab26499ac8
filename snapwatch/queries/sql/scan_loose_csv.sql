-- uses: dated_rows
SELECT coalesce(COLUMNS(*), '') AS "\0"
FROM (SELECT raw_filename, ${data_columns} FROM dated_rows WHERE age = 1 AND raw_filename <> '')
