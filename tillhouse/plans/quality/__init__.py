"""Per-layer data quality checks and cross-layer reconciliation."""
