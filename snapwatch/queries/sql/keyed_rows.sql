-- The rows that belong to a disclosure.
-- uses: dated_rows
SELECT * FROM dated_rows WHERE api_number IS NOT NULL AND upload_key IS NOT NULL
