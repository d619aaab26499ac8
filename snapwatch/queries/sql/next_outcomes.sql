-- Whether the next snapshot changed or dropped each appearance of a disclosure.
-- uses: appearances
SELECT a.age, a.api_number, a.upload_key, a.operator_name,
       a.version IS DISTINCT FROM b.version AS changed
FROM appearances a
LEFT JOIN appearances b
  ON a.api_number = b.api_number AND a.upload_key = b.upload_key AND a.next_date = b.snapshot_date
WHERE a.age > 1
