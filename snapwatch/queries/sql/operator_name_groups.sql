WITH RECURSIVE named AS (
    SELECT DISTINCT operator_name, api_number, upload_key FROM snapshot_rows
    WHERE operator_name <> ''
), spellings AS (
    SELECT * FROM company_lookup
    WHERE company <> '' AND raw_name IN (SELECT operator_name FROM named)
), links AS (
    SELECT a.operator_name AS one, b.operator_name AS other
    FROM named a JOIN named b USING (api_number, upload_key)
    UNION ALL
    SELECT a.raw_name, b.raw_name FROM spellings a JOIN spellings b USING (company)
), reach AS (
    SELECT operator_name AS one, operator_name AS other FROM named
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT one AS operator_name, min(other) AS group_name, count(*) AS group_size
FROM reach GROUP BY one
