"""Near-duplicate detection by 64-bit SimHash fingerprints (Charikar 2002) of word shingles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.sql import exprs
from fundloom.llm.batches import concat_ranges, to_normalized_word_bytes, chunk_by_size
from fundloom.llm.corpus import TEXT
from fundloom.llm.hamming import find_hamming_edges
from fundloom.operators.components import find_connected_components
from fundloom.operators.joins import broadcast_if_small, join_skewed
from fundloom.session import materialize_as_parquet

HASH_SEED = 42

_SLICE_BYTES = 1 << 20


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` (a signed long) and `component_id`.

    Fingerprints within Hamming distance `max_distance` share an edge, and `component_id` is the smallest id in
    the connected component. The edge search is exact. Rows with a null id are connected like any other but never
    supply the `component_id`, so it is null for a component that contains only such rows.
    """
    fingerprints_df = materialize_as_parquet(
        docs.select(
            "doc_id", fingerprint(F.expr(TEXT), shingle_words).alias("fingerprint")
        )
    )
    labelled_df = join_skewed(
        fingerprints_df,
        _min_per_component(fingerprints_df, "doc_id", max_distance),
        ["fingerprint"],
    )
    return labelled_df.selectExpr("doc_id", "fingerprint", "lowest AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component: one with the smallest id, nulls last."""
    hashed_df = docs.select(
        F.struct("*").alias("row"),
        fingerprint(F.expr(TEXT), shingle_words).alias("fingerprint"),
    )
    indexed_df = materialize_as_parquet(
        hashed_df.selectExpr("*", "monotonically_increasing_id() AS place")
    )
    fingerprints_df = indexed_df.select("row.doc_id", "place", "fingerprint")
    components_df = _min_per_component(
        fingerprints_df, "struct(doc_id IS NULL, doc_id, place)", max_distance
    )
    duplicates_df = materialize_as_parquet(
        join_skewed(fingerprints_df, components_df, ["fingerprint"])
        .where("place != lowest.place")
        .select("place")
    )
    return indexed_df.join(
        broadcast_if_small(duplicates_df), "place", "left_anti"
    ).select("row.*")


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a non-null text: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are space-joined words with A-Z lower-cased, and repeated shingles count each time. A text with fewer
    than `shingle_words` words is a single shingle, and a text with no words has the fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_size(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(texts[start:end], shingle_words)
                    for start, end in chunks
                ]
            )
        )

    return F.arrow_udf(fingerprint_batch, "long")(text)


def _min_per_component(
    fingerprints_df: DataFrame, rank_expr: str, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with the minimum of `rank_expr` over its component, as `lowest`."""
    distinct_df = materialize_as_parquet(
        fingerprints_df.groupBy("fingerprint").agg(
            *exprs(f"min({rank_expr}) AS lowest")
        )
    )
    roots_df = find_connected_components(
        find_hamming_edges(distinct_df.select("fingerprint"), max_distance)
    )
    members_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members_df = materialize_as_parquet(
        members_df.selectExpr(
            "fingerprint", "lowest", "coalesce(root, fingerprint) AS root"
        )
    )
    component_min_df = members_df.groupBy("root").agg(*exprs("min(lowest) AS lowest"))
    return join_skewed(members_df.drop("lowest"), component_min_df, ["root"]).drop(
        "root"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    word_bytes, word_offsets, doc_offsets = to_normalized_word_bytes(texts)
    n_words = np.diff(doc_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.sign(n_words))
    shingle_starts = concat_ranges(doc_offsets[:-1], n_shingles)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(n_words, shingle_words), n_shingles
    )
    byte_slices = map(
        slice,
        word_offsets[shingle_starts].tolist(),
        (word_offsets[shingle_ends] - 1).tolist(),
    )
    shingles = map(word_bytes.tobytes().__getitem__, byte_slices)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(shingle_starts),
    )

    # Count set bits one hash byte at a time: multiply each text's byte-value histogram by the bits of each value.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bits_of_byte = (np.arange(256)[:, None] >> np.arange(8)) & 1
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ bits_of_byte
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
    ).view("<i8")
