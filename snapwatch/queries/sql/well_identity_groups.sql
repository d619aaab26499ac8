WITH RECURSIVE filings AS (
    SELECT * FROM (SELECT api_number, upload_key FROM snapshot_rows
                   UNION SELECT api_number, upload_key FROM change_history)
    WHERE upload_key <> '' AND trim(api_number, '0') <> ''
), links AS (
    SELECT DISTINCT a.api_number AS one, b.api_number AS other
    FROM filings a JOIN filings b USING (upload_key)
), reach AS (
    SELECT one, other FROM links
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT one AS api_number, min(other) AS group_id, count(*) AS group_size
FROM reach GROUP BY one HAVING count(*) > 1
