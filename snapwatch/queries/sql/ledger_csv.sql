SELECT nullif(upload_key, '') AS upload_key, nullif(date_added, '') AS date_added, num_records,
       nullif(weekly_report, '') AS weekly_report
FROM upload_ledger
