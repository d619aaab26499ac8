SELECT nullif(api_number, '') AS api_number, nullif(upload_key, '') AS upload_key,
       nullif(new_date, '') AS new_date, nullif(type_of_diff, '') AS type_of_diff,
       coalesce(fields_changed, '') AS fields_changed,
       nullif(operator_name, '') AS operator_name, nullif(orig_date, '') AS orig_date
FROM change_history
