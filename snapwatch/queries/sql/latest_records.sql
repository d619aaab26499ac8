SELECT * FROM chem_records WHERE snapshot_date = (SELECT max(snapshot_date) FROM chem_records)
