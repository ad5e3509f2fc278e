SELECT sale_id, change, CASE WHEN change = 'update' THEN differing END AS changed_columns,
       old_amount, new_amount
FROM (
    SELECT sale_id, o.total_amount AS old_amount, n.total_amount AS new_amount,
           CASE WHEN o.sale_id IS NULL THEN 'insert' WHEN n.sale_id IS NULL THEN 'delete'
                ELSE 'update' END AS change,
           concat_ws(',',
               if(o.client_id IS DISTINCT FROM n.client_id, 'client_id', NULL),
               if(o.product_id IS DISTINCT FROM n.product_id, 'product_id', NULL),
               if(o.sale_date_time IS DISTINCT FROM n.sale_date_time, 'sale_date_time', NULL),
               if(o.quantity IS DISTINCT FROM n.quantity, 'quantity', NULL),
               if(o.total_amount IS DISTINCT FROM n.total_amount, 'total_amount', NULL),
               if(o.region_id IS DISTINCT FROM n.region_id, 'region_id', NULL)
           ) AS differing
    FROM current_sales o FULL JOIN ops_sales n USING (sale_id)
)
WHERE change <> 'update' OR differing <> ''
