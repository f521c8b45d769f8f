-- Every container with its number and application.
-- uses: all_samples
SELECT container_id,
       if(regexp_full_match(digits, '[0-9]{1,38}'), digits, NULL)::DECIMAL(38, 0) AS container_number,
       app_id,
       count(*) AS n_samples
FROM (
    SELECT *, replace(replace(container_id, 'ContainerResource_container_e', ''), '_', '') AS digits
    FROM all_samples
)
GROUP BY ALL
