-- uses: appearances, successive_appearances
WITH reverts AS (
    SELECT api_number, upload_key, a.snapshot_date AS reverted_on,
           max(b.snapshot_date) AS restored_from
    FROM successive_appearances a JOIN appearances b USING (api_number, upload_key, version)
    WHERE a.version <> a.last_version AND b.snapshot_date < a.snapshot_date
    GROUP BY ALL
)
SELECT api_number, upload_key, reverted_on, restored_from,
       count(DISTINCT version) AS n_versions_between
FROM reverts JOIN appearances USING (api_number, upload_key)
WHERE restored_from < snapshot_date AND snapshot_date < reverted_on
GROUP BY ALL
