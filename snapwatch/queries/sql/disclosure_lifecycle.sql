-- uses: successive_appearances
SELECT api_number, upload_key, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(*) AS n_snapshots, count(DISTINCT version) AS n_versions,
       count(*) FILTER (version <> last_version) AS n_edits,
       CASE WHEN min(age) > 1 THEN 'removed'
            WHEN arg_min(version, age) = arg_max(version, age) THEN 'original'
            ELSE 'edited' END AS status
FROM successive_appearances GROUP BY api_number, upload_key
