SELECT sale_key, sale_id, date_key, total_amount, region_key,
       CASE WHEN region_key IS NULL THEN 'missing' ELSE 'unknown' END AS cause
FROM archive_facts ANTI JOIN ops_regions ON region_id = region_key
