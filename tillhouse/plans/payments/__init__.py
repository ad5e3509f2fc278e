"""Payment file ingestion, payment table loads, and reconciliation of payments with sales."""
