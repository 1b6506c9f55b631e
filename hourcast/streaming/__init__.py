"""Structured Streaming jobs that update tables incrementally as forecasts arrive."""
