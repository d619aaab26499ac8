-- uses: transitions
SELECT snapshot_date, api_number, upload_key, old_volume, new_volume,
       new_volume::DOUBLE / nullif(old_volume, 0)::DOUBLE AS ratio
FROM transitions WHERE old_volume <> new_volume
