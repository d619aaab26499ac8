-- uses: valid_dates
SELECT upload_key, date_added, num_records,
       CASE WHEN weekly_report IS NULL AND upload_key IS NOT NULL AND day <= DATE '2023-12-30'
            THEN '2023-12-30' ELSE weekly_report END AS weekly_report
FROM upload_ledger LEFT JOIN valid_dates ON text = date_added
