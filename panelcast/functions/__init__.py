"""Column expressions for time of day, geohashes, categorical encoding and arithmetic."""
