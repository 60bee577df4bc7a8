"""Investor analytics: holdings and gains, fund flows, behaviour, and approximate aggregates."""
