WITH split AS (SELECT file_id, count(*) AS records FROM file_records GROUP BY file_id),
clean AS (
    SELECT file_id, count(*) AS kept, count(DISTINCT payment_id) AS ids
    FROM clean_records GROUP BY file_id
)
SELECT file_id, data_lines, data_lines - coalesce(records, 0) AS malformed_lines,
       coalesce(kept, 0) AS kept_records, coalesce(records, 0) - kept_records AS dropped_records,
       coalesce(kept - ids, 0) AS duplicate_ids,
       CASE WHEN kept IS NULL THEN 'fail' WHEN kept > ids THEN 'warn' ELSE 'pass' END AS verdict
FROM file_headers LEFT JOIN split USING (file_id) LEFT JOIN clean USING (file_id)
WHERE len(missing) = 0
