"""Building corpus-wide token tables and joining them back to each document's token frequencies.

Token frequencies are heavily skewed, so the join is split in two: the most frequent tokens, up to a fixed byte
budget, are broadcast and summed map-side, and only the rare ones are shuffled.
The result does not depend on the cutoff between frequent and rare tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs
from fundloom.llm.batches import SLICE_BYTES, Tokens, segment_sums, slice_batches
from fundloom.session import materialize_as_parquet

BROADCAST_BYTES = 8 << 20

Splitter = Callable[[pa.Array], Tokens]


@dataclass(frozen=True)
class TokenValues:
    """A materialized lookup `table` of `token`, `frequency` and numeric `columns`, for every token `split` produces."""

    split: Splitter
    table: DataFrame
    columns: Sequence[str]


def count_tokens(
    docs: DataFrame, splitter: Splitter, token_type: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Return each distinct `token` in `docs.text`, its `frequency`, and its `train_count` in rows flagged `train`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            tokens = splitter(batch["text"])
            is_train = np.repeat(
                batch["train"].to_numpy(zero_copy_only=False), np.diff(tokens.bounds)
            )
            train_counts = np.bincount(
                tokens.codes[is_train], minlength=len(tokens.distinct)
            )
            columns = [tokens.distinct, np.bincount(tokens.codes), train_counts]
            yield pa.record_batch(columns, ["token", "frequency", "train_count"])

    partial_counts_df = docs.select("text", "train").mapInArrow(
        count_batches, f"token {token_type}, frequency long, train_count long"
    )
    return partial_counts_df.groupBy("token").agg(
        *exprs("sum(frequency) AS frequency", "sum(train_count) AS train_count")
    )


def sum_token_values(
    docs: DataFrame,
    *lookups: TokenValues,
    broadcast_bytes: int = BROADCAST_BYTES,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the `text` column with the sum of each value column over the text's tokens, as doubles."""
    passthrough_df = docs.drop("text")
    fields = [f"{name} {dtype}" for name, dtype in passthrough_df.dtypes]
    for i, lookup in enumerate(lookups):
        fields += [f"{name} double" for name in lookup.columns]
        fields += [
            f"rare_{i} array<struct<token: {dict(lookup.table.dtypes)['token']}, times: int>>"
        ]
    frequent = [
        (lookup.split, _collect_frequent_tokens(lookup, broadcast_bytes))
        for lookup in lookups
    ]
    frequent_sums_df = docs.mapInArrow(
        partial(_sum_frequent_tokens, frequent, slice_bytes), ", ".join(fields)
    )
    indexed_df = materialize_as_parquet(
        frequent_sums_df.selectExpr("*", "monotonically_increasing_id() AS row")
    )

    rare_value_dfs = [
        indexed_df.selectExpr("row", f"inline(rare_{i})")
        .join(lookup.table, "token")
        .selectExpr(
            "row", *(f"times * double({name}) AS {name}" for name in lookup.columns)
        )
        for i, lookup in enumerate(lookups)
    ]
    value_columns = [name for lookup in lookups for name in lookup.columns]
    rare_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), rare_value_dfs
    )
    rare_df = rare_df.groupBy("row").agg(
        *exprs(*(f"sum({name}) AS rest_{name}" for name in value_columns))
    )
    total_exprs = (
        f"{name} + coalesce(rest_{name}, 0) AS {name}" for name in value_columns
    )
    return indexed_df.join(rare_df, "row", "left").selectExpr(
        *passthrough_df.columns, *total_exprs
    )


def _collect_frequent_tokens(lookup: TokenValues, max_bytes: int) -> pa.Table:
    """Collect the tokens in the highest frequency bands that fit in `max_bytes`. There are at most 252 bands."""
    banded_df = lookup.table.selectExpr("*", "int(4 * log2(frequency)) AS band")
    token_bytes_expr = (
        "4 + octet_length(token)"
        if dict(banded_df.dtypes)["token"] == "string"
        else "8"
    )
    band_sizes = (
        banded_df.groupBy("band")
        .agg(*exprs(f"sum({token_bytes_expr} + {8 * len(lookup.columns)})"))
        .collect()
    )
    excluded_bands = [
        band
        for band, _ in band_sizes
        if sum(size for other_band, size in band_sizes if other_band >= band)
        > max_bytes
    ]
    frequent_df = banded_df.where(f"band > {max(excluded_bands, default=-1)}")
    return frequent_df.selectExpr(
        "token", *(f"double({name}) AS {name}" for name in lookup.columns)
    ).toArrow()


def _sum_frequent_tokens(
    frequent: Sequence[tuple[Splitter, pa.Table]],
    slice_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each text, sum the values of its frequent tokens and list its rare tokens with their counts."""
    for batch in slice_batches(batches, slice_bytes):
        result = batch.drop_columns("text")
        for i, (splitter, table) in enumerate(frequent):
            tokens = splitter(batch["text"])
            token_codes = (
                pc.index_in(table["token"], value_set=tokens.distinct)
                .fill_null(-1)
                .to_numpy()
            )
            matched_rows = np.flatnonzero(token_codes >= 0)
            for name in table.column_names[1:]:
                values = np.zeros(len(tokens.distinct))
                values[token_codes[matched_rows]] = table[name].to_numpy()[matched_rows]
                result = result.append_column(
                    name, pa.array(segment_sums(values[tokens.codes], tokens.bounds))
                )
            is_rare = np.ones(len(tokens.distinct), bool)
            is_rare[token_codes[matched_rows]] = False
            rare_tokens, counts = tokens.where(is_rare).counted()
            field_arrays = [
                rare_tokens.distinct.take(rare_tokens.codes),
                pa.array(counts, pa.int32()),
            ]
            rare_lists = pa.ListArray.from_arrays(
                rare_tokens.bounds,
                pa.StructArray.from_arrays(field_arrays, ["token", "times"]),
            )
            result = result.append_column(f"rare_{i}", rare_lists)
        yield result
