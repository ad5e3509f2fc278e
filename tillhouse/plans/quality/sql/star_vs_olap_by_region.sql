SELECT coalesce(region_name, 'Non défini') AS region_name,
       count(*) FILTER (model = 'star') AS star_count,
       count(*) FILTER (model = 'olap') AS olap_count,
       coalesce(sum(total_amount) FILTER (model = 'star'), 0)::DECIMAL(20, 2) AS star_revenue,
       coalesce(sum(total_amount) FILTER (model = 'olap'), 0)::DECIMAL(20, 2) AS olap_revenue
FROM (
    SELECT *, 'star' AS model FROM archive_facts
    UNION ALL SELECT DISTINCT *, 'olap' FROM archive_facts WHERE sale_id IS NOT NULL
)
LEFT JOIN named_regions ON region_id = region_key
GROUP BY 1
