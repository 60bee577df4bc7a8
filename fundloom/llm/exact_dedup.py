"""Sort-based exact deduplication: sorting by content makes duplicate texts adjacent.

Spark samples range boundaries, range-partitions the normalised bytes and sorts each partition externally. The
partition key is a text's prefix, its digest and the row's id, which keeps the boundaries small for long texts
and spreads even one huge duplicate group over many partitions. Equality is checked on the full content.

Adjacent rows are compared within each sorted batch. Only runs at a batch boundary can continue in another batch,
and one row per run is enough to merge them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.sql import exprs
from fundloom.operators.joins import join_skewed
from fundloom.session import materialize_as_parquet

_SORT_PREFIX_BYTES = 32

KeepStrategy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser | None = None,
) -> DataFrame:
    """Return each document's `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (of the normalised text).

    Texts are duplicates if their bytes match after `normalise`; null is treated as empty. Exactly one row per group
    is kept, even if ids repeat: one with the smallest or largest id. A null id is kept only if the group has no
    non-null id.
    """
    runs_df = materialize_as_parquet(
        _build_sorted_runs(docs.select("doc_id", "text"), keep, normalise).drop("row")
    )
    interior_df = runs_df.where("NOT at_edge").selectExpr(
        "doc_id", "keep_id", "group_size", "leads AS kept", "text_sha256"
    )
    boundary_df = (
        runs_df.where("at_edge")
        .drop("keep_id", "group_size")
        .join(_merge_boundary_runs(runs_df, keep), "run")
    )
    return interior_df.union(
        boundary_df.selectExpr(
            "doc_id", "keep_id", "group_size", "leads AND wins", "text_sha256"
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser | None = None,
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    first_rows_df = materialize_as_parquet(
        _build_sorted_runs(docs, keep, normalise).where("leads")
    )
    boundary_df = first_rows_df.where("at_edge").join(
        _merge_boundary_runs(first_rows_df, keep).where("wins"), "run", "left_semi"
    )
    return (
        first_rows_df.where("NOT at_edge")
        .select("row.*")
        .union(boundary_df.select("row.*"))
    )


def _build_sorted_runs(
    docs: DataFrame, keep: KeepStrategy, normalise: Normaliser | None
) -> DataFrame:
    """Sort by content and assign each `row` to a `run` of adjacent duplicates; `leads` flags a run's row to keep."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    text = F.expr("coalesce(string(row.text), '')")
    content = (F.coalesce(normalise(text), F.lit("")) if normalise else text).cast(
        "binary"
    )
    id_order = (
        F.asc_nulls_last("doc_id")
        if keep == "smallest"
        else F.desc_nulls_last("doc_id")
    )
    sorted_df = (
        docs.selectExpr("struct(*) AS row", "doc_id", "spark_partition_id() AS origin")
        .withColumns(
            {
                "head": F.substring(content, 1, _SORT_PREFIX_BYTES),
                "text_sha256": F.sha2(content, 256),
            }
        )
        .repartitionByRange("head", "text_sha256", "doc_id", "origin")
        .withColumn("content", content)
        .sortWithinPartitions("head", "text_sha256", "content", id_order)
        .selectExpr(
            "row",
            "doc_id",
            "text_sha256",
            "content",
            "monotonically_increasing_id() AS run",
        )
    )
    extra_columns = [
        "doc_id AS keep_id",
        "0L AS group_size",
        "true AS leads",
        "true AS at_edge",
    ]
    schema = sorted_df.selectExpr("*", *extra_columns).schema.toNullable()
    return sorted_df.mapInArrow(_compare_adjacent_rows, schema)


def _compare_adjacent_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content = batch["content"]
        digests = batch["text_sha256"]
        is_run_start = np.append(True, pc.not_equal(content[1:], content[:-1]))
        run_starts = np.flatnonzero(is_run_start)
        run_sizes = np.diff(run_starts, append=len(batch))
        first_row_indices = np.repeat(run_starts, run_sizes)
        is_boundary = pc.is_in(digests, digests.take([0, len(batch) - 1]))
        content_indices = pa.array(
            np.arange(len(batch)),
            mask=~(is_run_start & is_boundary.to_numpy(zero_copy_only=False)),
        )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "doc_id": batch["doc_id"],
                "text_sha256": digests,
                "content": content.take(content_indices),
                "run": batch["run"].take(first_row_indices),
                "keep_id": batch["doc_id"].take(first_row_indices),
                "group_size": np.repeat(run_sizes, run_sizes),
                "leads": is_run_start,
                "at_edge": is_boundary,
            }
        )


def _merge_boundary_runs(runs_df: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Return the global `keep_id` and `group_size` of each boundary `run`; `wins` flags the run with the kept row."""
    boundary_df = runs_df.where("at_edge AND leads")
    keep_expr = (
        "min(struct(doc_id IS NULL, doc_id, run))"
        if keep == "smallest"
        else "max(struct(doc_id, run))"
    )
    groups_df = boundary_df.groupBy("content").agg(
        *exprs(f"{keep_expr} AS best", "sum(group_size) AS group_size")
    )
    return join_skewed(
        boundary_df.select("content", "run"), groups_df, ["content"]
    ).selectExpr(
        "run", "best.doc_id AS keep_id", "group_size", "run = best.run AS wins"
    )
