SELECT *, 'kept' AS origin FROM ops_payments ANTI JOIN delivered_payments USING (payment_id)
UNION ALL
SELECT * EXCLUDE (file_id, line_no),
       CASE WHEN payment_id IN (SELECT payment_id FROM ops_payments)
            THEN 'updated' ELSE 'inserted' END
FROM delivered_payments
