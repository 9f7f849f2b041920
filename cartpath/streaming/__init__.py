"""Structured Streaming forms of the purchase-path job."""
