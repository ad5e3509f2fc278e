SELECT DISTINCT strftime(moment, '%Y%m%d')::INTEGER AS date_key, day(moment)::INTEGER AS day,
       month(moment)::INTEGER AS month, quarter(moment)::INTEGER AS quarter,
       year(moment)::INTEGER AS year, dayname(moment) AS day_of_week,
       isodow(moment)::INTEGER AS day_of_week_num
FROM landed_moments
