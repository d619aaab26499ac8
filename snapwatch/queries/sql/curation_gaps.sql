WITH raw AS (
    SELECT snapshot_date, upload_key, ingredient_key FROM snapshot_rows WHERE upload_key IS NOT NULL
), curated AS (
    SELECT snapshot_date, upload_key, ingredient_key FROM chem_records WHERE upload_key IS NOT NULL
), counted AS (
    SELECT snapshot_date, upload_key,
           count(*) FILTER (side = 'raw') AS n_raw,
           count(*) FILTER (side = 'curated') AS n_curated,
           count(*) FILTER (side = 'both') AS n_matched
    FROM (SELECT *, 'raw' AS side FROM raw
          UNION ALL SELECT *, 'curated' FROM curated
          UNION ALL SELECT *, 'both' FROM (SELECT * FROM raw INTERSECT ALL SELECT * FROM curated))
    GROUP BY ALL
), gaps AS (
    SELECT *, (SELECT min(c.snapshot_date) FROM curated c
               WHERE c.upload_key = g.upload_key AND c.snapshot_date > g.snapshot_date) AS curated_on
    FROM counted g WHERE n_raw <> n_matched OR n_curated <> n_matched
)
SELECT snapshot_date, upload_key,
       CASE WHEN n_raw = 0 THEN 'orphaned' WHEN n_curated > 0 THEN 'mismatched'
            WHEN curated_on IS NOT NULL THEN 'delayed' ELSE 'missing' END AS status,
       n_raw, n_curated, n_matched, curated_on
FROM gaps
