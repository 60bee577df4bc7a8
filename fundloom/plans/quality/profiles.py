"""Schema-agnostic profiling of raw datasets. Each dataset is scanned once; `line_no` is not treated as data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame

from fundloom.functions.sketches import distinct_sketch
from fundloom.functions.sql import exprs, identifier, inline_table, literal
from fundloom.functions.text import as_date, as_written, inferred_type, is_number
from fundloom.sources.roles import LINE_NO


def get_data_columns(raw_df: DataFrame) -> list[str]:
    """Return a raw dataset's column names, excluding `line_no`."""
    return [name for name in raw_df.columns if name != LINE_NO]


def get_original_headers(raw_df: DataFrame) -> list[str]:
    """Return the data columns' headers as they appear in the source, where they may be empty or duplicated."""
    return [
        raw_df.schema[name].metadata.get("header", name)
        for name in get_data_columns(raw_df)
    ]


def compute_column_stats(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact counts of rows, missing values, numeric values and dates for each column."""
    return aggregate_per_column(
        datasets,
        n_rows="count(*)",
        n_missing="count_if(value IS NULL)",
        n_numbers=f"count_if({is_number('value')})",
        n_dates=f"count({as_date('value')})",
    ).fillna(0)


def infer_dataset_column_types(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Infer the type that fits all values of each column, defaulting to `text` for an empty dataset."""
    return aggregate_per_column(datasets, inferred_type=inferred_type("value")).fillna(
        "text"
    )


def estimate_column_cardinalities(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count. Only sketches are shuffled."""
    estimate_expr = f"hll_sketch_estimate({distinct_sketch('value')})"
    return (
        aggregate_per_column(
            datasets, n_values="count(value)", approx_distinct=estimate_expr
        )
        .fillna(0)
        .drop("column_no")
    )


def aggregate_per_column(
    datasets: Mapping[str, DataFrame], **aggregations: str
) -> DataFrame:
    """Apply `aggregations` to every column, exposed as `value` (null if missing). Empty datasets yield null results."""
    column_metadata: list[tuple] = []
    cell_dfs = []
    for dataset, raw_df in datasets.items():
        columns = get_data_columns(raw_df)
        exploded = raw_df.selectExpr(
            f"posexplode(array({', '.join(map(identifier, columns))})) AS (place, text)"
        )
        cell_dfs.append(
            exploded.selectExpr(
                f"place + {len(column_metadata)} AS slot",
                f"{as_written('text')} AS value",
            )
        )
        column_metadata += [
            (len(column_metadata) + i, dataset, i + 1, name)
            for i, name in enumerate(get_original_headers(raw_df))
        ]
    agg_exprs = exprs(*(f"{expr} AS {name}" for name, expr in aggregations.items()))
    aggregated = reduce(DataFrame.union, cell_dfs).groupBy("slot").agg(*agg_exprs)
    metadata_df = inline_table(
        aggregated.sparkSession,
        column_metadata,
        "slot int, dataset string, column_no int, column_name string",
    )
    return metadata_df.join(aggregated, "slot", "left").drop("slot")


def preview_datasets(datasets: Mapping[str, DataFrame], limit: int = 5) -> DataFrame:
    """Return the first `limit` rows of each dataset in file order, unpivoted to one row per cell."""
    previews = []
    for dataset, raw_df in datasets.items():
        header_column_pairs = zip(
            get_original_headers(raw_df), map(identifier, get_data_columns(raw_df))
        )
        cell_exprs = ", ".join(
            f"struct({literal(header)}, {as_written(name)})"
            for header, name in header_column_pairs
        )
        row_expr = f"struct({LINE_NO}, array({cell_exprs}) AS cells) AS row"
        first_rows = raw_df.orderBy(LINE_NO).limit(limit).selectExpr(row_expr)
        previews.append(
            first_rows.selectExpr(
                "posexplode(array_sort(collect_list(row))) AS (place, row)"
            ).selectExpr(
                f"{literal(dataset)} AS dataset",
                "place + 1 AS row_no",
                "inline(row.cells) AS (column_name, value)",
            )
        )
    return reduce(DataFrame.union, previews)


def compute_dataset_shapes(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the `compute_dataset_shape` results of several datasets into one DataFrame."""
    incomplete_count_expr = (
        "size(array_remove(has_missing, false)) AS n_incomplete_columns"
    )
    shape_dfs = (
        compute_dataset_shape(raw_df).selectExpr(
            f"{literal(dataset)} AS dataset",
            "* EXCEPT (has_missing)",
            incomplete_count_expr,
        )
        for dataset, raw_df in datasets.items()
    )
    return reduce(DataFrame.union, shape_dfs)


def compute_dataset_shape(raw_df: DataFrame) -> DataFrame:
    """Return one row with `n_rows`, `n_columns`, `n_duplicates` and a `has_missing` flag per column.

    `n_duplicates` excludes each row's first occurrence. Rows are compared by a 128-bit hash and a bitmask of
    their missing values, and only these are shuffled.
    """
    aliases = [f"value_{i}" for i in range(len(get_data_columns(raw_df)))]
    value_exprs = (
        f"coalesce({as_written(identifier(name))}, '') AS {alias}"
        for name, alias in zip(get_data_columns(raw_df), aliases)
    )
    hash_exprs = [
        f"xxhash64({seed}, {', '.join(aliases)}) AS digest_{seed}" for seed in (1, 2)
    ]
    missing_bits = [
        f"shiftleft(bigint({alias} = ''), {i % 64})" for i, alias in enumerate(aliases)
    ]
    missing_masks = [
        f"{' | '.join(bits)} AS gaps_{i}"
        for i, bits in enumerate(batched(missing_bits, 64))
    ]
    has_missing = (
        f"getbit(bit_or(gaps_{i // 64}), {i % 64}) <=> 1" for i in range(len(aliases))
    )
    return (
        raw_df.selectExpr(*value_exprs)
        .groupBy(*exprs(*hash_exprs, *missing_masks))
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS n_rows",
            f"{len(aliases)} AS n_columns",
            "coalesce(sum(count - 1), 0) AS n_duplicates",
            f"array({', '.join(has_missing)}) AS has_missing",
        )
    )
