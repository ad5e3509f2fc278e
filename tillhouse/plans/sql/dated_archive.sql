SELECT *,
       CASE WHEN date_key BETWEEN 10000000 AND 99999999
            THEN CAST(try_strptime(date_key::TEXT, '%Y%m%d') AS DATE) END AS real_date,
       CASE WHEN regexp_full_match(printf('%06d', time_key), '([01]\d|2[0-3])[0-5]\d[0-5]\d')
            THEN regexp_replace(printf('%06d', time_key), '(..)(..)(..)', '\1:\2:\3')
       END AS real_time
FROM archive_facts
