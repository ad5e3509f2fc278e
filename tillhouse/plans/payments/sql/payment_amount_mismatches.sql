SELECT * FROM mismatched_payments
