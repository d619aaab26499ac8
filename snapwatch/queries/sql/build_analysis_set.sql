-- uses: first_seen
SELECT ${data_columns},
       (SELECT if(count(DISTINCT bg_cas) = 1 AND count(bg_cas) = count(*), min(bg_cas), NULL)
        FROM chem_records c
        WHERE c.snapshot_date = r.snapshot_date AND c.upload_key = r.upload_key
          AND c.ingredient_key = r.ingredient_key) AS bg_cas,
       (SELECT min(category) FROM cas_lookup l WHERE l.cas_number = r.cas_number) AS cas_category,
       (SELECT min(company) FROM company_lookup WHERE raw_name = operator_name) AS operator_company,
       (SELECT min(company) FROM company_lookup WHERE raw_name = supplier_name) AS supplier_company,
       (SELECT first_day FROM first_seen f WHERE f.upload_key = r.upload_key) AS first_seen
FROM snapshot_rows r
WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshot_rows)
