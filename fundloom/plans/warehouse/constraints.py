"""Constraint checks for the star schema. Parquet does not enforce constraints, so they are validated after the load."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs
from fundloom.plans.warehouse.schema import TABLES, TableSpec


def count_constraint_violations(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec] = TABLES
) -> DataFrame:
    """Return one row per declared constraint with its violation count. Each check reads a single column."""
    result_dfs = []
    for name, spec in specs.items():
        df = tables[name]
        checks = [
            (
                "primary_key",
                spec.primary_key,
                _count_primary_key_violations(df, spec.primary_key),
            ),
            *(
                ("unique", column, _count_duplicates(df, column))
                for column in spec.unique
            ),
            *(
                ("not_null", column, _count_nulls(df, column))
                for column in spec.not_null
            ),
            *(
                ("foreign_key", key, _count_orphans(df, key, tables[dim_name]))
                for key, dim_name in spec.foreign_keys.items()
            ),
        ]
        result_dfs += [
            count_df.selectExpr(
                f"'{name}' AS table_name",
                f"'{rule}' AS rule",
                f"'{column}' AS column_name",
                "violations",
            )
            for rule, column, count_df in checks
        ]
    return reduce(DataFrame.union, result_dfs)


def _count_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Count nulls and duplicates in an integer key. Keys are packed into 64-bit bitmaps, so dense keys shuffle little."""
    bucket_counts = df.groupBy(*exprs(f"shiftright({key}, 6)")).agg(
        *exprs(
            "count(*) AS n_rows",
            f"coalesce(bit_count(bit_or(shiftleft(1L, int({key} & 63)))), 0) AS n_keys",
        )
    )
    return bucket_counts.selectExpr("coalesce(sum(n_rows - n_keys), 0) AS violations")


def _count_duplicates(df: DataFrame, column: str) -> DataFrame:
    return df.selectExpr(f"count({column}) - count(DISTINCT {column}) AS violations")


def _count_nulls(df: DataFrame, column: str) -> DataFrame:
    return df.where(f"{column} IS NULL").selectExpr("count(*) AS violations")


def _count_orphans(df: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
    """Count rows whose key is missing from the dimension. Pre-aggregating by key avoids shuffling the fact rows."""
    key_counts = df.where(f"{key} IS NOT NULL").groupBy(key).count()
    return key_counts.join(dimension, key, "left_anti").selectExpr(
        "coalesce(sum(count), 0) AS violations"
    )
