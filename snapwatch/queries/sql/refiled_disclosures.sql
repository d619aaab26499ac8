-- uses: refilings
SELECT * EXCLUDE (snapshot_date) FROM refilings
WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshot_rows)
