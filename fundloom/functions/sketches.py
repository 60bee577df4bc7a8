"""Mergeable sketches for approximating counts that are too expensive to compute exactly."""

from __future__ import annotations

# 2^14 registers give a standard error of 0.8% in at most 16 kB. Small sets use far less and are nearly exact.
_REGISTER_BITS = 14


def distinct_sketch(value: str) -> str:
    """Build a HyperLogLog sketch of the distinct non-null values, for `hll_union_agg` and `hll_sketch_estimate`."""
    return f"hll_sketch_agg({value}, {_REGISTER_BITS})"
