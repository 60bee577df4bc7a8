"""Exact ranks and medians within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs
from fundloom.operators.joins import join_skewed
from fundloom.operators.running import (
    MAX_GROUP_ROWS,
    RunningAggregate,
    scan_in_slices,
    split_large_groups,
)


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return the exact `median` of `value_col` per group, averaging the two middle values for an even count."""
    regular_df, large_df = split_large_groups(df, keys, max_group_rows)
    medians = regular_df.groupBy(*keys).agg(*exprs(f"median({value_col}) AS median"))
    if large_df is None:
        return medians
    return medians.unionByName(
        _summarize_groups(
            _rank_distinct_values(large_df, keys, value_col), keys, value_col
        ).drop("group_size")
    )


def rank_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add each row's `rank` (by `value_col` descending, shared by ties), its `group_size` and the group's `median`."""
    regular_df, large_df = split_large_groups(df, keys, max_group_rows)
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {value_col} DESC"
    unbounded_window = (
        f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    ranked = regular_df.selectExpr(
        "*",
        f"bigint(rank() OVER ({window})) AS rank",
        f"count(*) {unbounded_window} AS group_size",
        f"percentile({value_col}, 0.5) {unbounded_window} AS median",
    )
    if large_df is None:
        return ranked
    ranked_values = _rank_distinct_values(large_df, keys, value_col)
    rank_lookup = join_skewed(
        ranked_values.select(*keys, value_col, "rank"),
        _summarize_groups(ranked_values, keys, value_col),
        keys,
    )
    return ranked.unionByName(join_skewed(large_df, rank_lookup, [*keys, value_col]))


def _rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with their row count (`copies`) and descending `rank`."""
    value_counts = df.groupBy(*keys, value_col).agg(
        *exprs("count(*) AS copies", f"-{value_col} AS descending")
    )
    cumulative_counts = scan_in_slices(
        keys, value_counts, ["descending"], so_far=RunningAggregate("sum", "copies")
    )
    return cumulative_counts.selectExpr(
        *keys, value_col, "copies", "so_far - copies + 1 AS rank"
    )


def _summarize_groups(
    ranked_values: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    group_sizes = ranked_values.groupBy(*keys).agg(*exprs("sum(copies) AS group_size"))
    middle_values = join_skewed(ranked_values, group_sizes, keys).where(
        "rank <= group_size DIV 2 + 1 AND rank + copies > (group_size + 1) DIV 2"
    )
    return middle_values.groupBy(*keys, "group_size").agg(
        *exprs(f"avg({value_col}) AS median")
    )
