"""Compare the generic operators with plain Python, using low thresholds to exercise the large-group code paths."""

import random
import re
import statistics
from collections import defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from fundloom.operators.components import find_connected_components
from fundloom.operators.correlation import (
    find_correlated_pairs,
    find_candidate_tile_pairs,
)
from fundloom.operators.numbering import add_row_numbers
from fundloom.operators.overlap import find_top_overlaps
from fundloom.operators.ranking import group_medians, rank_in_groups
from fundloom.operators.rows import deduplicate_keep_last
from fundloom.operators.running import RunningAggregate, scan_groups
from fundloom.operators.series import (
    forward_fill_daily,
    join_as_of,
    forward_fill_incremental,
)
from tests.helpers import assert_rows_equal, get_explain_output, collect_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

SERIES_SCHEMA = "key string, date date, value int"


def jan(day):
    return date(2024, 1, day)


def test_deduplicate_keep_last_preserves_nulls_in_last_row(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, None), (None, 1, "y")],
        "key string, line int, text string",
    )
    assert_rows_equal(
        deduplicate_keep_last(df, ["key"], ["line"]), [("a", 2, None), (None, 1, "y")]
    )


def test_join_as_of(spark):
    series_df = spark.createDataFrame(
        [("a", jan(2), 1), ("a", jan(5), 2)], SERIES_SCHEMA
    )
    expected = [
        ("a", jan(1), None),
        ("a", jan(2), 1),
        ("a", jan(4), 1),
        ("a", jan(4), 1),
        ("a", jan(30), 2),
    ]
    expected += [("b", jan(5), None), (None, jan(5), None)]
    events_df = spark.createDataFrame(
        [row[:2] for row in expected], "key string, day date"
    )
    assert_rows_equal(
        join_as_of(events_df, series_df, ["key"], "day", "value").select(
            "key", "day", "value"
        ),
        expected,
    )


def test_incremental_forward_fill_returns_only_changed_rows(spark):
    initial_rows = [("a", jan(2), 1), ("a", jan(6), 2), ("b", jan(1), 9)]
    existing_df = forward_fill_daily(
        spark.createDataFrame(initial_rows, SERIES_SCHEMA), ["key"], ["value"]
    )
    updates_df = spark.createDataFrame(
        [("a", jan(1), 0), ("a", jan(4), 5), ("a", jan(6), 2)], SERIES_SCHEMA
    )
    changes_df = forward_fill_incremental(
        existing_df, updates_df, ["key"], ["value"]
    ).select("date", "value", "previous.value")
    assert_rows_equal(changes_df, [(jan(1), 0, None), (jan(4), 5, 1), (jan(5), 5, 1)])


def test_row_numbers_are_consecutive_across_partitions(spark):
    sorted_df = (
        spark.range(1000)
        .selectExpr("if(id % 3 = 0, 0, id % 7) AS key", "id")
        .orderBy("key", "id")
    )
    numbered_df = add_row_numbers(sorted_df, "n")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_rows(numbered_df) == [
        (n, *row) for n, row in enumerate(sorted(collect_rows(sorted_df)), start=1)
    ]


@pytest.mark.parametrize("max_group_rows", [1000, 20])
def test_running_aggregates(spark, max_group_rows):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaaaaaaaaaaabbbbcd"), n, rng.choice([None] * 20 + [-3, 5, 8]))
        for n in range(200)
    ]
    expected, seen = [], defaultdict(list)
    for key, step, value in rows:
        previous = seen[key][-1] if seen[key] else None
        seen[key] += [] if value is None else [value]
        expected.append(
            (
                key,
                step,
                value,
                sum(seen[key]) if seen[key] else None,
                max(seen[key], default=None),
                previous,
            )
        )

    def add_running_aggregates(df, scan):
        previous = RunningAggregate("last", "value", include_current=False)
        return scan(
            df,
            ["step"],
            total=RunningAggregate("sum", "value"),
            top=RunningAggregate("max", "value"),
            before=previous,
        )

    df = spark.createDataFrame(rows, "key string, step int, value int")
    assert_rows_equal(
        scan_groups(df, ["key"], add_running_aggregates, max_group_rows), expected
    )


@pytest.mark.parametrize("max_group_rows", [1000, 3])
def test_ranks_and_medians(spark, max_group_rows):
    rng = random.Random(6)
    groups = {
        f"size {n}": [float(rng.randint(-9, 9)) for _ in range(n)]
        for n in (1, 2, 4, 5, 60, 61)
    }
    groups["tied"] = [0.0, -0.0] * 4
    df = spark.createDataFrame(
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x double",
    )
    medians = {key: statistics.median(values) for key, values in groups.items()}
    assert_rows_equal(group_medians(df, ["key"], "x", max_group_rows), medians.items())
    assert_rows_equal(
        rank_in_groups(df, ["key"], "x", max_group_rows),
        [
            (key, x, 1 + sum(y > x for y in xs), len(xs), medians[key])
            for key, xs in groups.items()
            for x in xs
        ],
    )


def test_connected_components_of_long_chain_star_and_cycles(spark):
    chain = random.Random(7).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (600, 601),
        (601, 600),
        (700, 700),
    ]
    expected = [
        *((n, 0) for n in range(1, 300)),
        *((n, 400) for n in [*range(401, 450), 500]),
        (601, 600),
    ]
    assert_rows_equal(
        find_connected_components(spark.createDataFrame(edges, "a int, b int")),
        expected,
    )


@pytest.mark.parametrize(("max_basket", "tile_size"), [(1000, 1000), (3, 40)])
def test_top_overlaps_with_varying_basket_sizes(spark, max_basket, tile_size):
    rng = random.Random(8)
    items = [f"{n:03}" for n in range(320)]
    basket_sizes = (
        [1] * 9 + [2] * 15 + [3] * 9 + [5, 9, 9] * 9 + [10] * 66 + [20, 30, 70, 300]
    )
    memberships = [
        (item, member)
        for member, size in enumerate(basket_sizes)
        for item in rng.sample(items, size)
    ]
    members_by_item = {
        item: {member for other, member in memberships if other == item}
        for item in items
    }
    expected = []
    for item, members in members_by_item.items():
        ranked = sorted(
            (-len(members & other_members), other)
            for other, other_members in members_by_item.items()
            if other != item and members & other_members
        )
        expected += [
            (item, rank, b, -n, -n / len(members | members_by_item[b]))
            for rank, (n, b) in enumerate(ranked[:5], start=1)
        ]
    memberships_df = spark.createDataFrame(memberships * 2, "item string, member int")
    assert_rows_equal(
        find_top_overlaps(memberships_df, 5, max_basket, tile_size), expected
    )


def test_large_baskets_of_unrelated_items_are_not_exploded_into_pairs(spark, capsys):
    membership_matrix = np.random.default_rng(0).random((2000, 20)) < 0.5
    memberships_df = spark.createDataFrame(
        np.argwhere(membership_matrix).tolist(), "item int, member int"
    )
    overlap_counts = membership_matrix.astype(int) @ membership_matrix.T - 99 * np.eye(
        len(membership_matrix), dtype=int
    )
    top_matches = np.argsort(-overlap_counts, kind="stable")[:, :5].tolist()
    overlaps_df = find_top_overlaps(memberships_df, 5).select("item", "rank", "other")
    assert_rows_equal(
        overlaps_df,
        [
            (item, *entry)
            for item, others in enumerate(top_matches)
            for entry in enumerate(others, start=1)
        ],
    )
    overlaps_df.explain("formatted")
    assert max(
        map(float, re.findall(r"rowCount=([^)]+)", capsys.readouterr().out))
    ) <= membership_matrix.sum() + 5 * len(membership_matrix)


@pytest.mark.parametrize("tile_size", [1000, 2])
def test_correlated_pairs_over_common_periods(spark, tile_size):
    rng = random.Random(9)
    market_returns = [rng.gauss(0, 1) for _ in range(40)]
    series = {}
    for n in range(30):
        periods = range(rng.randint(0, 15), rng.randint(20, 40))
        series[f"{n:02}"] = {p: market_returns[p] + rng.gauss(0, 0.33) for p in periods}
    for n in range(12):
        series[f"whole {n}"] = {
            p: market_returns[p - n % 3] + rng.gauss(0, 0.3) for p in range(40)
        }
    series["constant"] = dict.fromkeys(range(40), 0.1)
    series["constant late"] = {
        p: 0.1 if p >= 5 else market_returns[p] for p in range(40)
    }
    series["tiny moves"] = {
        p: 1e6 + market_returns[p] * 1e-3 if p < 19 else 0.0 for p in range(40)
    }
    series["short"] = {p: market_returns[p] for p in range(14)}
    expected = []
    for a, b in combinations(sorted(series), 2):
        common_periods = sorted(series[a].keys() & series[b].keys())
        x, y = ([series[series_id][p] for p in common_periods] for series_id in (a, b))
        if (
            len(common_periods) >= 12
            and len(set(x)) > 1
            and len(set(y)) > 1
            and statistics.correlation(x, y) >= 0.9
        ):
            expected.append(
                ("g", a, b, len(common_periods), statistics.correlation(x, y))
            )
    rows = [
        ("g", name, min(values), list(values.values()))
        for name, values in series.items()
    ]
    df = spark.createDataFrame(
        [*rows, ("alone", "z", 0, market_returns)],
        "group string, id string, start int, values array<double>",
    )
    assert ("short", "tiny moves") in [pair[1:3] for pair in expected]
    assert_rows_equal(find_correlated_pairs(df, 0.9, 12, tile_size), expected)


def test_candidate_tile_pairs_are_pruned_by_period_overlap_and_angle(spark):
    tiles = [
        (0, 0, 40, 0.0),
        (1, 0, 40, 0.4),
        (2, 0, 40, 1.0),
        (3, 28, 60, 3.0),
        (4, 29, 60, None),
    ]
    tiles_df = spark.createDataFrame(
        tiles, "tile int, start int, end int, angle double"
    ).selectExpr("*", "'g' AS group")
    pairs_df = (
        find_candidate_tile_pairs(tiles_df, 0.9, 12)
        .where("tile_a < tile_b")
        .drop("group")
    )
    assert_rows_equal(pairs_df, [(0, 1), (0, 3), (1, 3), (2, 3), (3, 4)])


def test_connected_components_size_estimates_do_not_compound_across_iterations(spark):
    components_df = find_connected_components(
        spark.range(40).selectExpr("id", "id + 1 AS next")
    )
    assert_rows_equal(components_df, [(n, 0) for n in range(1, 41)])
    assert re.search(
        r"sizeInBytes=[\d.]+ (B|KiB)\b", get_explain_output(components_df, "cost")
    )
