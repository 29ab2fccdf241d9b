"""Models that are trained on aggregated data and applied as column expressions."""
