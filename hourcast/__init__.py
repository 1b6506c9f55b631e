"""Fetch, clean, store and analyse hourly weather forecasts with Apache Spark."""

__version__ = "0.1.0"
