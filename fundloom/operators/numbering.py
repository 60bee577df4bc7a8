"""Consecutive global row numbers, computed without moving the table into a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame

from fundloom.session import materialize

# `monotonically_increasing_id` is the partition ID followed by this many bits for the row's offset in the partition.
_ROW_OFFSET_BITS = 33


def add_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Prepend `output_col`, a 1-based row number that follows the order of `sorted_df`. Row order is preserved.

    Each partition numbers its own rows, and the result is materialized so that losing an executor cannot
    change the IDs. Only one row count per partition is collected to convert them to global row numbers.
    """
    with_ids = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _place")
    )
    partition_expr = f"int(shiftright(_place, {_ROW_OFFSET_BITS}))"
    partition_sizes = dict(
        with_ids.selectExpr(f"{partition_expr} AS partition")
        .groupBy("partition")
        .count()
        .collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_expr = f"CAST(split('{','.join(map(str, offsets))}', ',') AS ARRAY<BIGINT>)[{partition_expr}]"
    return with_ids.selectExpr(
        f"{offset_expr} + (_place & {(1 << _ROW_OFFSET_BITS) - 1}) AS {output_col}",
        "* EXCEPT (_place)",
    )
