"""Skew-aware many-to-one joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundloom.operators.rows import block_filter_pushdown

MAX_BROADCAST_ROWS = 1_000_000


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, which is unique on `keys`, so that adaptive query execution (AQE) can split hot keys.

    Spark broadcasts the lookup table if it is small enough. Otherwise it splits skewed partitions, but only if
    both sides come directly from a shuffle and no later step relies on the join's partitioning. A table just
    aggregated by the join keys fails the first condition, so its partitioning is hidden from Spark, as is the result's.
    """
    joined = df.join(block_filter_pushdown(lookup_df, *keys), list(keys), how)
    return block_filter_pushdown(joined, *keys)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `MAX_BROADCAST_ROWS` rows. Its columns must be fixed-width."""
    return df.hint("broadcast") if df.count() <= MAX_BROADCAST_ROWS else df
