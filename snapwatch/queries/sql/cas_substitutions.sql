-- uses: plain_edits
WITH chemicals AS (
    SELECT cas_number, min(bg_cas) AS chemical FROM cas_lookup WHERE category = 'valid' GROUP BY ALL
)
SELECT snapshot_date, api_number, upload_key, ingredient_key,
       old_value AS old_cas, new_value AS new_cas,
       a.chemical AS old_chemical, b.chemical AS new_chemical,
       CASE WHEN a.chemical IS NULL AND b.chemical IS NULL THEN 'unresolved'
            WHEN a.chemical IS NULL THEN 'revealed'
            WHEN b.chemical IS NULL THEN 'obscured'
            WHEN a.chemical = b.chemical THEN 'respelled' ELSE 'replaced' END AS change
FROM plain_edits
LEFT JOIN chemicals a ON a.cas_number = old_value
LEFT JOIN chemicals b ON b.cas_number = new_value
WHERE field = 'cas_number'
