SELECT method, min(run) AS loaded_in_run
FROM (
    SELECT method, 1 AS run FROM stored_methods
    UNION ALL SELECT upper(trim(method, ' ')), 2 FROM file_records
)
WHERE method <> ''
GROUP BY method
