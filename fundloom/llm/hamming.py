"""Hamming-distance similarity join on 64-bit fingerprints, using deletion-variant signatures (Zhang et al. 2013).

When split into `distance // 2 + 1` segments, two fingerprints within the distance differ by at most one bit in
some segment. Masking that bit as a wildcard makes the segments equal, so an equi-join on all single-wildcard
variants finds every matching pair. For an even distance the last segment needs only one variant: a pair missed by
the other segments has all its differing bits in those segments.

Fingerprints that share a segment value are grouped into tiles of bounded size, and the join runs on tiles, not
rows. Each task verifies its tile pairs and emits only the edges needed to preserve their connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.sql import exprs
from fundloom.llm.batches import concat_ranges, chunk_by_size
from fundloom.operators.joins import join_skewed
from fundloom.session import materialize_as_parquet

TILE_SIZE = 32_768

_BITS = 64
# Tile pairs needing at most this many comparisons are verified in the join condition, dropping false positives early.
_BRUTE_FORCE_THRESHOLD = 256
_COMPARISON_BATCH_SIZE = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges `(a, b)` between distinct `fingerprint` values.

    The edges form the same connected components as the full set of pairs within `distance`. A segment value shared
    by more than `tile_size` fingerprints is hashed into several tiles, which are all compared with each other.
    """
    if not 0 <= distance < _BITS // 2:
        raise ValueError(f"distance must be from 0 to {_BITS // 2 - 1}")
    segments_sql = ", ".join(
        f"struct({bits.start}, {bits.stop}, {_bit_mask(bits)}L)"
        for bits in _split_bit_segments(distance)
    )
    segments_df = fingerprints.selectExpr(
        "fingerprint", f"inline(array({segments_sql})) AS (low, high, mask)"
    )
    segments_df = segments_df.selectExpr(
        "fingerprint", "low", "high", "fingerprint & mask AS value"
    )
    tile_counts_df = segments_df.groupBy("low", "value").agg(
        *exprs(f"ceil(count(*) / {tile_size}) AS tiles")
    )
    tiles_df = materialize_as_parquet(
        join_skewed(
            segments_df, tile_counts_df.where("tiles > 1"), ["low", "value"], "left"
        )
        .groupBy(
            "low",
            "high",
            "value",
            *exprs("pmod(xxhash64(fingerprint), coalesce(tiles, 1)) AS tile"),
        )
        .agg(*exprs("collect_list(fingerprint) AS members"))
    )

    last_wildcard = "high - 1" if distance % 2 else f"if(high = {_BITS}, low, high - 1)"
    variants_df = tiles_df.selectExpr(
        "*", f"explode(sequence(low, {last_wildcard})) AS wildcard"
    ).selectExpr(
        "* EXCEPT (value, high)",
        "value & ~shiftleft(1L, wildcard) AS variant",
        "getbit(value, wildcard) AS bit",
    )
    join_condition = f"""
        a.wildcard = b.wildcard AND a.variant = b.variant
        AND (a.bit < b.bit OR a.bit = b.bit AND a.wildcard = a.low AND a.tile <= b.tile)
        AND (
            bigint(size(a.members)) * size(b.members) > {_BRUTE_FORCE_THRESHOLD}
            OR exists(a.members, x -> exists(b.members, y -> x != y AND bit_count(x ^ y) <= {distance}))
        )
    """
    pairs_df = variants_df.alias("a").join(
        variants_df.alias("b").hint("merge"), F.expr(join_condition)
    )
    pairs_df = pairs_df.selectExpr(
        "a.low", "b.bit - a.bit AS spent", "a.members AS these", "b.members AS those"
    )
    return pairs_df.mapInArrow(partial(_verify_candidates, distance), "a long, b long")


def _split_bit_segments(distance: int) -> list[range]:
    n_segments = distance // 2 + 1
    return [
        range(low, high)
        for low, high in pairwise(
            _BITS * i // n_segments for i in range(n_segments + 1)
        )
    ]


def _bit_mask(bits: range | np.ndarray) -> int:
    """Return a signed 64-bit mask with exactly the given bits set."""
    return int(np.uint64(sum(1 << int(bit) for bit in bits)).view(np.int64))


def _verify_candidates(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = np.union1d(batch["these"].flatten(), batch["those"].flatten())
        roots = np.arange(len(nodes))
        for segment, segment_distance in product(
            _split_bit_segments(distance), range(min(distance, 1) + 1)
        ):
            tile_pairs = batch.filter(
                (batch["low"].to_numpy() == segment.start)
                & (batch["spent"].to_numpy() == segment_distance)
            )
            for a, b in _generate_candidates(
                tile_pairs, segment, distance - segment_distance
            ):
                is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= distance
                roots = _union_components(
                    roots,
                    np.searchsorted(nodes, a[is_match]),
                    np.searchsorted(nodes, b[is_match]),
                )
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            [nodes[is_non_root], nodes[roots[is_non_root]]], ["a", "b"]
        )


def _generate_candidates(
    tile_pairs: pa.RecordBatch, segment: range, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprint pairs from paired tiles that match on one of `max_distance + 1` blocks outside the segment.

    The candidates include every pair that differs in at most `max_distance` bits outside the segment.
    """
    sides = tile_pairs["these"], tile_pairs["those"]
    left, right = (side.flatten().to_numpy() for side in sides)
    left_pair_ids, right_pair_ids = (
        side.value_parent_indices().to_numpy().view(np.uint64) for side in sides
    )
    for block in np.array_split(np.setdiff1d(range(_BITS), segment), max_distance + 1):
        left_keys = (left & _bit_mask(block)).view(
            np.uint64
        ) + left_pair_ids * _HASH_MULTIPLIER
        right_keys = (right & _bit_mask(block)).view(
            np.uint64
        ) + right_pair_ids * _HASH_MULTIPLIER
        order = np.argsort(right_keys)
        match_starts = np.searchsorted(right_keys[order], left_keys)
        match_counts = (
            np.searchsorted(right_keys[order], left_keys, "right") - match_starts
        )
        for start, end in chunk_by_size(match_counts, _COMPARISON_BATCH_SIZE):
            right_indices = order[
                concat_ranges(match_starts[start:end], match_counts[start:end])
            ]
            yield np.repeat(left[start:end], match_counts[start:end]), right[
                right_indices
            ]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components joined by the edges `(a, b)` and return each node's root, the lowest in its component."""
    while (roots_differ := roots[a] != roots[b]).any():
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
