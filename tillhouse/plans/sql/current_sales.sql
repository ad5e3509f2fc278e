SELECT * FROM sound_sales
QUALIFY row_no = max(row_no) OVER (PARTITION BY sale_id)
