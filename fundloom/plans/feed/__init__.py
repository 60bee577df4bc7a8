"""Validate, parse and archive the raw JSON responses from the price feed."""
