SELECT snapshot_date, ${data_columns} FROM snapshot_rows
WHERE snapshot_date = (
    SELECT max(snapshot_date) FROM snapshot_rows WHERE snapshot_date <= DATE '2024-01-20')
