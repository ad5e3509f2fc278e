"""Input table readers and warehouse table storage."""
