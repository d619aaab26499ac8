-- uses: backfill_history
SELECT * FROM backfill_history
WHERE new_date = (SELECT max(snapshot_date)::VARCHAR FROM snapshot_rows)
