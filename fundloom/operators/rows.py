"""Small row-level operators: blocking filter pushdown, deduplicating by key, and counting rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs, identifier, literal


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent later filters on `columns` from being pushed below the expressions that compute them.

    Spark pushes a filter through a projection by inlining the projected expression, so an expensive parse
    would run once per predicate and once more for the output. Filters on a generator's output are not pushed down.
    Rows are unchanged. The given columns move to the end; all others can still be pruned and filtered at the scan.
    """
    column_list = ", ".join(map(identifier, columns))
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the last row per key by `order`. Rows with the same key that tie on `order` must be exact duplicates.

    This uses an aggregate rather than a window, so each task reduces a hot key to one row before the shuffle. With
    one `order` column, unused columns are pruned; with several, pass only the columns that are needed.
    """
    value_cols = [identifier(name) for name in df.columns if name not in keys]
    order_cols = [identifier(name) for name in order]
    grouped = df.groupBy(*keys)
    if len(order_cols) == 1:
        return grouped.agg(
            *exprs(
                *(f"max_by({name}, {order_cols[0]}) AS {name}" for name in value_cols)
            )
        )
    struct_fields = ", ".join(
        [*order_cols, *(name for name in value_cols if name not in order_cols)]
    )
    return grouped.agg(*exprs(f"max(struct({struct_fields})) AS last")).selectExpr(
        *keys, *(f"last.{name}" for name in value_cols)
    )


def row_counts(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per DataFrame, with its name in `label_col` and its row count in `n_rows`."""
    counts = (
        df.selectExpr(f"{literal(name)} AS {label_col}", "count(*) AS n_rows")
        for name, df in dfs.items()
    )
    return reduce(DataFrame.union, counts)
