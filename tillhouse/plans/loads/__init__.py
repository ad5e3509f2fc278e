"""Jobs that load and maintain the source, raw, star schema and OLAP layers."""
