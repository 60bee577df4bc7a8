"""Running aggregates over groups of any size.

A window processes each group in a single task. That is the cheapest plan for regular groups, but does not scale
to a skewed group with a third of all rows. Such groups are range-partitioned into evenly sized slices instead:
each slice is aggregated by its own task, starting from the aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs
from fundloom.operators.joins import join_skewed
from fundloom.session import materialize

# Maximum number of rows of one group to sort in a single task. It affects query plans, never results.
MAX_GROUP_ROWS = 200_000


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of `value` within a group. `last` returns the latest non-null value."""

    function: Literal["sum", "min", "max", "last"]
    value: str
    include_current: bool = True

    def over(self, value: str, keys: Sequence[str], order: Sequence[str]) -> str:
        """Return the SQL window expression that applies this aggregate to `value`."""
        agg_expr = (
            f"last({value}, true)"
            if self.function == "last"
            else f"{self.function}({value})"
        )
        frame_end = "CURRENT ROW" if self.include_current else "1 PRECEDING"
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
        return f"{agg_expr} OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

    def total(self, value: str, order: Sequence[str]) -> str:
        """Return the SQL expression that aggregates `value` over a whole slice."""
        if self.function == "last":
            return f"max_by({value}, if({value} IS NULL, NULL, struct({', '.join(order)})))"
        return f"{self.function}({value})"


# Called as `scan(frame, order, name=RunningAggregate(...), ...)`: adds the named aggregates within each group.
# The `order` columns sort ascending and must be unique within a group.
Scan = Callable[..., DataFrame]


def scan_groups(
    frame: DataFrame,
    keys: Sequence[str],
    compute: Callable[[DataFrame, Scan], DataFrame],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Run `compute(df, scan)` over all groups, using `scan_whole` for regular and `scan_in_slices` for large ones."""
    regular_df, large_df = split_large_groups(frame, keys, max_group_rows)
    result = compute(regular_df, partial(scan_whole, keys))
    return (
        result
        if large_df is None
        else result.unionByName(compute(large_df, partial(scan_in_slices, keys)))
    )


def add_group_row_numbers(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, a 1-based row number within each group."""
    return scan_groups(
        frame,
        keys,
        lambda df, scan: scan(df, order, **{output_col: RunningAggregate("sum", "1")}),
    )


def split_large_groups(
    frame: DataFrame, keys: Sequence[str], max_group_rows: int = MAX_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups and groups above `max_group_rows` (None if there are none). Keys must be non-null."""
    large_keys = materialize(
        frame.groupBy(*keys).count().where(f"count > {max_group_rows}").select(*keys)
    )
    if large_keys.isEmpty():
        return frame, None
    flagged = join_skewed(
        frame, large_keys.selectExpr("*", "true AS _large"), keys, "left"
    )
    return flagged.where("_large IS NULL").select(*frame.columns), flagged.where(
        "_large"
    ).select(*frame.columns)


def scan_whole(
    keys: Sequence[str],
    frame: DataFrame,
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Compute running aggregates with one window partition per group."""
    return frame.selectExpr(
        "*",
        *(
            f"{agg.over(agg.value, keys, order)} AS {name}"
            for name, agg in aggregates.items()
        ),
    )


def scan_in_slices(
    keys: Sequence[str],
    frame: DataFrame,
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Compute the same result as `scan_whole`, distributing each group across tasks according to its size.

    The aggregate of all preceding slices is prepended to each slice as a seed row, which is dropped afterwards.
    """
    slice_keys = ["_slice", *keys]
    input_exprs = (f"{agg.value} AS {name}" for name, agg in aggregates.items())
    sliced = materialize(
        frame.repartitionByRange(*keys, *order).selectExpr(
            "*", *input_exprs, "spark_partition_id() AS _slice"
        )
    )
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *exprs(
            *(f"{agg.total(name, order)} AS {name}" for name, agg in aggregates.items())
        )
    )
    seed_exprs = (
        f"{RunningAggregate(agg.function, name, include_current=False).over(name, keys, ['_slice'])} AS {name}"
        for name, agg in aggregates.items()
    )
    seeded = sliced.selectExpr("*", "true AS _is_data").unionByName(
        slice_totals.selectExpr(*slice_keys, *seed_exprs, "false AS _is_data"),
        allowMissingColumns=True,
    )
    running_exprs = (
        f"{agg.over(name, slice_keys, ['_is_data', *order])} AS {name}"
        for name, agg in aggregates.items()
    )
    return (
        seeded.selectExpr(*frame.columns, *running_exprs, "_is_data")
        .where("_is_data")
        .drop("_is_data")
    )
