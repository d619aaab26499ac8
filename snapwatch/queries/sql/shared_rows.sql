-- For each audit, named by its later date, both sides' rows of the disclosures that both have.
-- uses: keyed_rows, appearances
WITH sides AS (
    SELECT b.snapshot_date AS audit, b.age AS audit_age, a.version <> b.version AS differs,
           r.snapshot_date = b.snapshot_date AS is_new, r.*
    FROM appearances a
    JOIN appearances b
      ON (a.api_number, a.upload_key) = (b.api_number, b.upload_key) AND a.age = b.age + 1
    JOIN keyed_rows r
      ON (r.api_number, r.upload_key) = (a.api_number, a.upload_key) AND r.age IN (a.age, b.age)
)
SELECT *, count(DISTINCT is_new) OVER (PARTITION BY audit, whole_row) = 1 AS unmatched
FROM sides
