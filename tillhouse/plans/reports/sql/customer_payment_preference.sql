SELECT client_id, CAST(sum(uses) AS BIGINT) AS payment_count, count(*) AS methods_used,
       first(method ORDER BY uses DESC, method) AS preferred_method, max(uses) AS preferred_count,
       max(uses) / sum(uses) AS preferred_share
FROM (
    SELECT client_id, upper(trim(method, ' ')) AS method, count(*) AS uses
    FROM ops_payments
    GROUP BY 1, 2
)
WHERE method <> ''
GROUP BY client_id
