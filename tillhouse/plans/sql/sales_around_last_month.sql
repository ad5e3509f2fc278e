-- Each sale's last version from before the last month, and its last one from then on.
SELECT *, in_batch = max(in_batch) OVER (PARTITION BY sale_id) AS is_final
FROM (
    SELECT *, load_date >= DATE '2025-06-01' AS in_batch
    FROM sound_sales
    QUALIFY row_no = max(row_no) OVER (PARTITION BY sale_id, in_batch)
)
