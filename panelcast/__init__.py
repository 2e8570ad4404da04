"""Spark jobs for demand forecasting per geohash cell and 15-minute interval."""

__version__ = "0.1.0"
