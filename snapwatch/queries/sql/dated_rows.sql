-- Every row with its snapshot's place in the series, and its data columns as one text.
-- uses: snapshot_dates
SELECT *, [${data_columns}] AS cells, to_json([${data_columns}])::VARCHAR AS whole_row
FROM snapshot_rows JOIN snapshot_dates USING (snapshot_date)
