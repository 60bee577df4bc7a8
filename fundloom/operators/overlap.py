"""Exact top-k set overlap: for each item, the items that share the most members with it, regardless of member skew.

A regular member adds 1 to each pair of its items. A *wide* member, such as a pooled account that buys a large
share of all funds, is never exploded into pairs: it is encoded as one bit in each of its items' bitsets. Bitsets
are compared in tiles, and each task keeps only the top matches per item. No other pair can reach the top k unless
a regular member contributes to it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.arrow import pickle_by_value
from fundloom.functions.sql import exprs
from fundloom.operators.joins import join_skewed
from fundloom.session import materialize_as_parquet

# These affect query plans, never results. A member's items are paired in baskets of about `MAX_BASKET_SIZE`. A member
# is wide if it has more than that, at least `_WIDE_SHARE` of all items, and is among the `_MAX_WIDE_MEMBERS` largest.
MAX_BASKET_SIZE = 128
TILE_SIZE = 1024
_WIDE_SHARE = 1 / 32
_MAX_WIDE_MEMBERS = 4096


def find_top_overlaps(
    memberships: DataFrame,
    limit: int,
    max_basket_size: int = MAX_BASKET_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Given (`item`, `member`) rows, return each item's top `limit` matches as `other`, `rank`, `shared` and `jaccard`."""
    edges = materialize_as_parquet(memberships.distinct())
    item_sizes = materialize_as_parquet(edges.groupBy("item").count())
    large_members = materialize_as_parquet(
        edges.groupBy("member")
        .agg(*exprs("count(*) AS width"))
        .where(f"width > {max_basket_size}")
    )
    wide_members = (
        large_members.where(f"width >= {_WIDE_SHARE * item_sizes.count()}")
        .orderBy(F.desc("width"), "member")
        .limit(_MAX_WIDE_MEMBERS)
    )
    member_bits = materialize_as_parquet(
        wide_members.selectExpr(
            "posexplode(sort_array(collect_list(member))) AS (bit, member)"
        )
    ).hint("broadcast")

    pairs = _generate_basket_pairs(
        edges.join(member_bits, "member", "left_anti"), large_members, max_basket_size
    )
    bitsets = (
        _build_bitsets(edges.join(member_bits, "member"), n_wide)
        if (n_wide := member_bits.count())
        else None
    )
    if bitsets is not None:
        candidates = _top_k_by_bitset(bitsets, limit + 1, tile_size)
        pairs = pairs.union(
            candidates.selectExpr("least(item, other)", "greatest(item, other)", "0L")
        )
    pair_counts = (
        pairs.where("item < other")
        .groupBy("item", "other")
        .agg(*exprs("sum(shared) AS shared"))
    )
    if bitsets is not None:
        pair_counts = _add_wide_member_counts(pair_counts, bitsets)

    symmetric_pairs = pair_counts.selectExpr(
        "stack(2, item, other, other, item) AS (item, other)", "shared"
    )
    top_matches = _top_k_per_item(symmetric_pairs, limit).join(
        item_sizes.toDF("item", "item_size"), "item"
    )
    return join_skewed(
        top_matches, item_sizes.toDF("other", "other_size"), ["other"]
    ).selectExpr(
        "item",
        "rank",
        "other",
        "shared",
        "shared / (item_size + other_size - shared) AS jaccard",
    )


def _top_k_per_item(pairs: DataFrame, limit: int) -> DataFrame:
    ranked = pairs.selectExpr(
        "*", "row_number() OVER (PARTITION BY item ORDER BY shared DESC, other) AS rank"
    )
    return ranked.where(f"rank <= {limit}")


def _generate_basket_pairs(
    edges: DataFrame, large_members: DataFrame, max_basket_size: int
) -> DataFrame:
    """Generate each member's item pairs. A large member's baskets are joined pairwise, distributed across all tasks."""
    baskets = (
        join_skewed(edges, large_members, ["member"], "left")
        .selectExpr(
            "member",
            "item",
            f"coalesce(ceil(width / {max_basket_size}), 1) AS n_baskets",
        )
        .groupBy(
            *exprs("member", "n_baskets", "pmod(xxhash64(item), n_baskets) AS basket")
        )
        .agg(*exprs("collect_list(item) AS items"))
    )
    split_baskets = baskets.where("n_baskets > 1")
    n_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated = split_baskets.selectExpr(
        "member", "items AS others", "explode(sequence(0, n_baskets - 1)) AS basket"
    )
    basket_pairs = replicated.repartition(n_partitions, "member", "basket").join(
        split_baskets.hint("merge"), ["member", "basket"]
    )
    return (
        basket_pairs.select("items", "others")
        .union(baskets.where("n_baskets = 1").select("items", "items"))
        .selectExpr("explode(items) AS item", "others")
        .selectExpr("item", "explode(others) AS other", "1L AS shared")
    )


def _build_bitsets(wide_edges: DataFrame, n_wide: int) -> DataFrame:
    words = wide_edges.groupBy(*exprs("item", "bit DIV 64 AS place")).agg(
        *exprs("bit_or(shiftleft(1L, bit)) AS word")
    )
    sparse_bitsets = words.groupBy("item").agg(
        *exprs("map_from_entries(collect_list(struct(place, word))) AS words")
    )
    dense_expr = f"transform(sequence(0L, {(n_wide - 1) // 64}), place -> coalesce(words[place], 0L)) AS bits"
    return materialize_as_parquet(sparse_bitsets.selectExpr("item", dense_expr))


def _top_k_by_bitset(bitsets: DataFrame, limit: int, tile_size: int) -> DataFrame:
    """Return each item's top `limit` matches, including itself, counting only wide members.

    Ties are broken by the lowest item, so among items with identical bitsets only the first `limit` can be a
    match, and the first item's matches can be reused for the rest.
    """
    numbered = bitsets.selectExpr(
        "*", "row_number() OVER (PARTITION BY bits ORDER BY item) AS place"
    )
    candidates = materialize_as_parquet(numbered.where(f"place <= {limit}"))
    n_tiles = math.ceil(candidates.count() / tile_size)
    tiled = candidates.selectExpr(
        "*",
        f"pmod(xxhash64(item), {n_tiles}) AS tile",
        f"explode(sequence(0L, {n_tiles - 1})) AS partner",
    ).selectExpr(
        *candidates.columns,
        "least(tile, partner) AS tile_a",
        "greatest(tile, partner) AS tile_b",
    )
    compare = pickle_by_value(_compare_tiles)
    item_type = dict(bitsets.dtypes)["item"]
    matches = tiled.groupBy("tile_a", "tile_b").applyInArrow(
        lambda rows: compare(rows, limit),
        f"item {item_type}, other {item_type}, shared bigint",
    )
    matches_by_bitset = (
        _top_k_per_item(matches.distinct(), limit)
        .join(candidates, "item")
        .select("bits", "other")
    )
    return bitsets.join(matches_by_bitset, "bits").select("item", "other")


def _compare_tiles(rows: pa.Table, limit: int) -> pa.Table:
    rows = rows.sort_by("item")
    bits = (
        rows["bits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(rows), -1)
    )
    query_indices = np.flatnonzero(rows["place"].to_numpy() == 1)
    shared = np.zeros((len(query_indices), len(rows)), np.int16)
    for word in bits.T:
        shared += np.bitwise_count(word[query_indices, None] & word)
    top_indices = np.argsort(-shared, kind="stable")[:, :limit]
    counts = np.take_along_axis(shared, top_indices, axis=1).astype(np.int64)
    items = rows["item"].take(query_indices.repeat(top_indices.shape[1]))
    others = rows["item"].take(top_indices.ravel())
    return pa.table({"item": items, "other": others, "shared": counts.ravel()}).filter(
        counts.ravel() > 0
    )


def _add_wide_member_counts(pairs: DataFrame, bitsets: DataFrame) -> DataFrame:
    pairs = join_skewed(pairs, bitsets, ["item"], "left")
    pairs = join_skewed(pairs, bitsets.toDF("other", "other_bits"), ["other"], "left")
    shared_bits_expr = "aggregate(zip_with(bits, other_bits, (a, b) -> bit_count(a & b)), 0, (total, n) -> total + n)"
    return pairs.selectExpr(
        "item", "other", f"shared + coalesce({shared_bits_expr}, 0) AS shared"
    )
