SELECT DISTINCT upper(trim(method, ' ')) AS method FROM ops_payments WHERE trim(method, ' ') <> ''
