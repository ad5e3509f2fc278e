SELECT * FROM typed_clients
WHERE created_at IS NOT NULL AND full_name IS NOT NULL AND email IS NOT NULL
