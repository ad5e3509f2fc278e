SELECT 'not_null' AS rule, *
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (region_key))) FROM archive_facts)
    ON COLUMNS(*) INTO NAME column_name VALUE violations
)
UNION ALL SELECT 'unique', 'sale_key', count(sale_key) - count(DISTINCT sale_key) FROM archive_facts
UNION ALL SELECT 'unique', 'sale_id', count(sale_id) - count(DISTINCT sale_id) FROM archive_facts
UNION ALL SELECT 'foreign_key', 'date_key', count(date_key) - count(real_date) FROM dated_archive
UNION ALL SELECT 'foreign_key', 'time_key', count(time_key) - count(real_time) FROM dated_archive
UNION ALL
SELECT 'foreign_key', 'product_key', count(product_key)
FROM archive_facts ANTI JOIN ops_products ON product_id = product_key
UNION ALL
SELECT 'foreign_key', 'customer_key', count(customer_key)
FROM archive_facts ANTI JOIN ops_clients ON client_id = customer_key
UNION ALL
SELECT 'foreign_key', 'region_key', count(region_key)
FROM archive_facts ANTI JOIN ops_regions ON region_id = region_key
