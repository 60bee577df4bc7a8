"""Helpers for building Spark SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal(value: str | int | float | bool | None) -> str:
    """Format `value` as a SQL literal. `$` is escaped to prevent Spark variable substitution."""
    if value is None:
        return "NULL"
    if not isinstance(value, str):
        return str(value)
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literals(values: Iterable[str | int | float | bool | None]) -> str:
    """Format `values` as comma-separated literals for `IN (...)` or `array(...)`."""
    return ", ".join(literal(value) for value in values)


def identifier(name: str) -> str:
    """Quote an arbitrary column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def map_lookup(mapping: Mapping[str, str], key: str) -> str:
    """Look up `key` in a small constant `mapping`, returning null if it is absent."""
    return f"try_element_at(map({literals(item for entry in mapping.items() for item in entry)}), {key})"


def exprs(*expressions: str) -> list[Column]:
    """Convert expression strings to Columns, for `agg` and other methods that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def inline_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows (at least one), inlined in the query plan so reading it triggers no job."""
    structs = ", ".join(
        f"CAST(struct({literals(row)}) AS STRUCT<{schema}>)" for row in rows
    )
    return spark.sql(f"SELECT entry.* FROM VALUES {structs} AS given(entry)")
