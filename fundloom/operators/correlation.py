"""Finding strongly correlated series within groups, without materializing all pairs.

Two series are compared over their overlapping periods, which differ from pair to pair, so hashing cannot safely
prune candidates. Instead, each group is sorted by span, then within a span by the angle to a pivot series, and split
into tiles of bounded size. A tile pair is pruned if the spans overlap too little, or if both tiles have the same
span and their angles are too far apart. Each task compares two tiles using a few matrix products, and only
qualifying pairs are emitted as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundloom.functions.arrow import pickle_by_value
from fundloom.functions.sql import exprs
from fundloom.operators.joins import join_skewed
from fundloom.operators.rows import block_filter_pushdown
from fundloom.operators.running import add_group_row_numbers
from fundloom.session import materialize_as_parquet

# Approximate number of series per tile. Affects the execution plan only, never the results.
TILE_SIZE = 1000
_CELLS_PER_CHECK = 2_000_000
_ANGLE_TOLERANCE = 1e-3


def find_correlated_pairs(
    series_df: DataFrame,
    min_correlation: float,
    min_periods: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the pairs in each `group` whose Pearson correlation over common periods is at least `min_correlation`.

    `series_df` has one row per `id`, with `values` for consecutive periods beginning at the integer `start`. The
    result has `group`, `id_a` < `id_b`, `n_periods` and `correlation`. A pair is excluded if either series is
    constant over the common periods.
    """
    ranked_df = add_group_row_numbers(
        materialize_as_parquet(_with_angles(series_df)),
        ["group"],
        ["start", "end", "angle", "id"],
        "rank",
    )
    tiled_df = materialize_as_parquet(
        ranked_df.selectExpr("* EXCEPT (rank)", f"(rank - 1) DIV {tile_size} AS tile")
    )
    tile_pairs_df = find_candidate_tile_pairs(tiled_df, min_correlation, min_periods)
    tile_assignments_df = tile_pairs_df.selectExpr(
        "*", "explode(array_distinct(array(tile_a, tile_b))) AS tile"
    )
    replicated_df = tiled_df.drop("end", "angle").join(
        tile_assignments_df, ["group", "tile"]
    )
    compare = pickle_by_value(_compare_tiles)
    return replicated_df.groupBy("group", "tile_a", "tile_b").applyInArrow(
        lambda rows: compare(rows, min_correlation, min_periods),
        "group string, id_a string, id_b string, n_periods bigint, correlation double",
    )


def find_candidate_tile_pairs(
    tiled_df: DataFrame, min_correlation: float, min_periods: int
) -> DataFrame:
    """Return the tile pairs (`tile_a` <= `tile_b`) in each `group` that may contain a qualifying pair of series.

    Pruning by angle is safe because a correlation is the cosine of an angle, and angles obey the triangle inequality.
    """
    tile_stats_df = tiled_df.groupBy("group", "tile").agg(
        *exprs(
            "min(start) AS start",
            "max(end) AS end",
            "min(start) = max(start) AND min(end) = max(end) AND count(angle) = count(*) AS is_uniform",
            "min(angle) AS least_angle",
            "max(angle) AS most_angle",
        )
    )
    exceeds_max_angle = f"""a.is_uniform AND b.is_uniform AND a.start = b.start AND a.end = b.end
                  AND b.least_angle - a.most_angle > {math.acos(min_correlation) + _ANGLE_TOLERANCE}"""
    overlap_expr = "least(a.end, b.end) - greatest(a.start, b.start)"
    pairs_df = tile_stats_df.alias("a").join(tile_stats_df.alias("b"), "group")
    return pairs_df.where(
        f"a.tile <= b.tile AND {overlap_expr} >= {min_periods} AND NOT ({exceeds_max_angle})"
    ).selectExpr("group", "a.tile AS tile_a", "b.tile AS tile_b")


def _with_angles(series_df: DataFrame) -> DataFrame:
    """Add each series' `end` and its `angle` to the pivot, the first series with the same group and span.

    The angle is null where it would be numerically unstable.
    """

    def dot(a: str, b: str) -> str:
        return f"aggregate(zip_with({a}, {b}, (x, y) -> x * y), 0D, (total, x) -> total + x)"

    mean_expr = "try_divide(aggregate(values, 0D, (total, x) -> total + x), size(values)) AS mean"
    rows = block_filter_pushdown(
        series_df.selectExpr("*", "start + size(values) AS end", mean_expr), "mean"
    )
    rows = block_filter_pushdown(
        rows.selectExpr("*", "transform(values, x -> x - mean) AS moves"), "moves"
    )
    rows = rows.selectExpr("*", f"sqrt({dot('moves', 'moves')}) AS norm")
    is_stable = "norm BETWEEN 1e-100 + 1e-6 * abs(mean) AND 1e100"
    span_keys = ["group", "start", "end"]
    pivots_df = (
        rows.where(is_stable)
        .groupBy(*span_keys)
        .agg(*exprs("min_by(struct(moves, norm), id) AS pivot"))
    )
    cosine_expr = (
        f"greatest(least({dot('moves', 'pivot.moves')} / norm / pivot.norm, 1), -1)"
    )
    return join_skewed(rows, pivots_df, span_keys, "left").selectExpr(
        *series_df.columns,
        "end",
        f"if({is_stable}, acos({cosine_expr}), NULL) AS angle",
    )


def _compare_tiles(
    rows: pa.Table, min_correlation: float, min_periods: int
) -> pa.Table:
    rows = rows.sort_by("id")
    values = _build_aligned_matrix(rows)
    tile_ids = rows["tile"].to_numpy()
    left, right = (
        np.flatnonzero(tile_ids == rows[tile_col][0].as_py())
        for tile_col in ("tile_a", "tile_b")
    )
    with np.errstate(all="ignore"):
        i, j = np.nonzero(
            _prefilter_pairs(values[left], values[right], min_correlation, min_periods)
        )
        a, b = left[i], right[j]
        is_unique_pair = (a < b) | (tile_ids[a] != tile_ids[b])
        a, b = np.minimum(a, b)[is_unique_pair], np.maximum(a, b)[is_unique_pair]
        n_periods, correlation = map(
            np.concatenate, zip(*_exact_correlations(values, a, b))
        )
    is_correlated = correlation >= min_correlation
    return pa.table(
        {
            "group": rows["group"].take(a[is_correlated]),
            "id_a": rows["id"].take(a[is_correlated]),
            "id_b": rows["id"].take(b[is_correlated]),
            "n_periods": n_periods[is_correlated],
            "correlation": np.minimum(correlation[is_correlated], 1.0),
        }
    )


def _build_aligned_matrix(rows: pa.Table) -> np.ndarray:
    """Build a series-by-period matrix, with NaN where a series has no value."""
    value_lists = rows["values"].combine_chunks()
    start = rows["start"].to_numpy()
    end = start + value_lists.value_lengths().to_numpy()
    periods = np.arange(start.min(), end.max())
    matrix = np.full((len(start), len(periods)), np.nan)
    matrix[(periods >= start[:, None]) & (periods < end[:, None])] = (
        value_lists.flatten().to_numpy()
    )
    return matrix


def _prefilter_pairs(
    x: np.ndarray, y: np.ndarray, min_correlation: float, min_periods: int
) -> np.ndarray:
    """Return a mask of candidate pairs, using a vectorized test that allows false positives.

    A pair also passes if catastrophic cancellation makes either variance unreliable.
    """
    has_x = (~np.isnan(x)).astype(float)
    has_y = (~np.isnan(y)).astype(float)
    x, y = (
        (
            np.nan_to_num(side - np.nanmedian(side, axis=1, keepdims=True))
            if len(side)
            else side
        )
        for side in (x, y)
    )
    n = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ (y**2).T
    centred_sq_x = sum_sq_x - sum_x**2 / n
    centred_sq_y = sum_sq_y - sum_y**2 / n
    meets_threshold = x @ y.T - sum_x * sum_y / n >= (min_correlation - 1e-4) * np.sqrt(
        centred_sq_x * centred_sq_y
    )
    is_unstable = (centred_sq_x < 1e-8 * sum_sq_x) | (centred_sq_y < 1e-8 * sum_sq_y)
    return (
        (n >= min_periods)
        & (sum_sq_x > 0)
        & (sum_sq_y > 0)
        & (meets_threshold | is_unstable)
    )


def _exact_correlations(
    values: np.ndarray, a: np.ndarray, b: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the common period counts and correlations of the given pairs, in chunks.

    Each pair is centred on its common periods. The correlation is NaN if either series is constant over them.
    """
    for chunk in np.array_split(
        np.arange(len(a)), 1 + len(a) * values.shape[1] // _CELLS_PER_CHECK
    ):
        x, y = values[a[chunk]], values[b[chunk]]
        is_common = ~(np.isnan(x) | np.isnan(y))
        n = is_common.sum(axis=1)
        first_common = is_common.argmax(axis=1)[:, None]
        # Subtracting the first common value makes a constant series exactly 0.
        x, y = (
            np.where(
                is_common, side - np.take_along_axis(side, first_common, axis=1), 0.0
            )
            for side in (x, y)
        )
        x, y = ((side - (side.sum(axis=1) / n)[:, None]) * is_common for side in (x, y))
        yield n, (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
