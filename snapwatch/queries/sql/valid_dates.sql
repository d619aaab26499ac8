-- Every text in the tables' date columns that is exactly yyyy-MM-dd and a real day.
WITH texts AS (
    SELECT date_added AS text FROM upload_ledger
    UNION SELECT new_date FROM change_history
    UNION SELECT job_end_date FROM snapshot_rows
), days AS (
    SELECT text, TRY_CAST(text AS DATE) AS day FROM texts
    WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
)
SELECT text, day, day + (6 - dayofweek(day))::INTEGER AS week_ending FROM days WHERE day IS NOT NULL
