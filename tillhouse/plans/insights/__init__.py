"""Sales analytics: cross-selling, customer models and daily revenue forecasts."""
