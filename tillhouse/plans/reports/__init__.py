"""Sales reports by time period, region, product and customer.

Sales are pre-aggregated by ID before any join, so joins shuffle one row per ID regardless of how
many sales that ID has.
"""
