"""Structured Streaming jobs that incrementally update stored tables and tolerate out-of-order data."""
