SELECT client_id, full_name, email, CAST(created_at AS DATE) AS signup_date FROM first_clients
