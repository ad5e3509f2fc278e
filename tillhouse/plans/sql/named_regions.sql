SELECT region_id,
       upper(trim(region_name, ' ')) AS region_name,
       upper(trim(region_code, ' ')) AS region_code
FROM ops_regions
