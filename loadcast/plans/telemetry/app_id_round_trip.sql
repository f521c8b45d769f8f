-- Every application id, as a number and back.
SELECT app_id,
       if(regexp_full_match(digits, '[0-9]{1,38}'), digits, NULL)::DECIMAL(38, 0) AS app_number,
       if(app_number >= 1000,
          regexp_replace(app_number::VARCHAR, '^(\d*)(\d{4})$', 'application_\1_\2'),
          NULL) AS restored_id,
       coalesce(restored_id = app_id, false) AS survives
FROM (
    SELECT app_id, replace(replace(app_id, 'application_', ''), '_', '') AS digits
    FROM (SELECT app_id FROM jobs_history UNION SELECT app_id FROM spark_driver)
    WHERE app_id IS NOT NULL
)
