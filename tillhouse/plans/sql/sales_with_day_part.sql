SELECT *, CASE WHEN hour(sale_date_time) BETWEEN 6 AND 11 THEN 'Matin'
               WHEN hour(sale_date_time) BETWEEN 12 AND 17 THEN 'Après-midi'
               WHEN hour(sale_date_time) BETWEEN 18 AND 22 THEN 'Soirée'
               ELSE 'Nuit' END AS day_part
FROM ops_sales
