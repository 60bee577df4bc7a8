"""Tests for realized gains, XIRR and approximate aggregates against exact, naive reference implementations."""

import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict, deque
from datetime import date, timedelta
from fractions import Fraction

import pytest

from fundloom.plans.inputs import FundData
from fundloom.plans.investors import flows, queries
from fundloom.plans.investors.estimates import find_frequent_keys
from fundloom.plans.investors.gains import compute_realized_gains
from fundloom.plans.quality.queries import approx_column_cardinality
from tests.helpers import (
    assert_rows_equal,
    get_explain_output,
    write_raw_folder,
    collect_rows,
    stated,
)


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("max_group_rows", [10_000, 60])
def test_realized_gains_match_fifo_reference(
    spark, tmp_path, many_tasks, max_group_rows
):
    choice = random.Random(2).choice
    sizes = ["0.1", "0.2", "0.3", "1", "7.000001", "25"]
    trades = [
        (
            "F",
            choice("PPPPPPQRST"),
            f"0{choice('12345')}-01-2024",
            choice(["SIP", "sell"]),
            choice(["10", "33.5"]),
            choice(sizes),
        )
        for _ in range(300)
    ]
    expected, lots = [], defaultdict(deque)
    for line_no, (_, investor, _, txn_type, amount, units) in sorted(
        enumerate(trades, start=1), key=lambda t: t[1][2:4]
    ):
        amount = Fraction(amount)
        units = Fraction(units)
        queue = lots[investor]
        if txn_type == "SIP":
            queue.append((units, amount / units))
            continue
        remaining, cost = units, 0
        while remaining and queue:
            lot_units, unit_cost = queue.popleft()
            matched = min(lot_units, remaining)
            remaining = remaining - matched
            cost = cost + matched * unit_cost
            queue.extendleft(
                [(lot_units - matched, unit_cost)] if lot_units > matched else []
            )
        expected.append(
            (
                line_no,
                *map(
                    float,
                    (
                        units - remaining,
                        remaining,
                        cost,
                        amount * (units - remaining) / units,
                    ),
                ),
            )
        )
    gains_df = compute_realized_gains(
        FundData(
            spark, write_raw_folder(tmp_path, investor_transactions=trades)
        ).trades,
        max_group_rows,
    )
    assert_rows_equal(
        gains_df.select(
            "line_no", "matched_units", "unmatched_units", "cost", "proceeds"
        ),
        expected,
    )


def test_large_trades_are_fully_matched_or_raise_on_overflow(spark, tmp_path):
    trades = [
        ("F", "P", "01-01-2024", "SIP", "30", "3e21"),
        ("F", "P", "02-01-2024", "sell", "50", "2e21"),
    ]
    gains_df = queries.fifo_realized_gains(
        spark, write_raw_folder(tmp_path, investor_transactions=trades)
    )
    assert_rows_equal(
        gains_df.select("matched_units", "unmatched_units", "cost", "gain"),
        [(2e21, 0.0, 20.0, 30.0)],
    )
    overflow_dir = write_raw_folder(
        tmp_path / "beyond", investor_transactions=[(*trades[1][:5], "1e33")]
    )
    with pytest.raises(Exception, match="more units than"):
        queries.fifo_realized_gains(spark, overflow_dir).collect()


def test_xirr_matches_hand_computed_values(spark, tmp_path):
    raw_dir = write_raw_folder(
        tmp_path,
        nav_history=[("F", "01-01-2023", "11"), ("far", "01-01-2261", "1")],
        investor_transactions=[
            ("F", "holds", "01-01-2022", "SIP", "100", "10"),
            ("F", "one day", "01-01-2023", "SIP", "100", "10"),
            ("F", "only sells", "01-01-2022", "sell", "100", "10"),
            ("far", "left long ago", "01-01-1701", "SIP", "100", "10"),
            ("far", "left long ago", "01-01-1702", "sell", "50", "10"),
            ("unpriced", "absent", "01-01-2022", "SIP", "100", "10"),
        ],
    )
    expected = [
        ("holds", 110.0, 0.1),
        ("one day", 110.0, None),
        ("only sells", 0.0, None),
        ("left long ago", 0.0, -0.5),
    ]
    assert_rows_equal(
        queries.investor_xirr(spark, raw_dir).select(
            "investor_id", "end_value", "xirr"
        ),
        expected,
        tolerance=1e-8,
    )


def test_xirr_gives_zero_net_present_value(spark, sample):
    trades_by_holding = defaultdict(list)
    sql = "SELECT investor_id, amfi_code, transaction_date, -direction * amount, direction * units FROM stated"
    for investor, code, *trade in stated(sample, "trades", sql):
        trades_by_holding[investor, code].append(trade)
    latest_navs = {code: (day, nav) for code, day, nav in stated(sample, "latest_nav")}
    rows = collect_rows(queries.investor_xirr(spark, sample))
    assert sorted(row[:2] for row in rows) == sorted(
        holding for holding in trades_by_holding if holding[1] in latest_navs
    )
    for investor, code, n_trades, end_date, end_value, rate in rows:
        days, amounts, units = zip(*trades_by_holding[investor, code])
        assert (n_trades, end_date) == (len(days), max(*days, latest_navs[code][0]))
        assert end_value == pytest.approx(
            max(round(sum(units), 4), 0) * latest_navs[code][1]
        )
        cash_flows = [
            ((day - min(days)).days / 365, amount)
            for day, amount in [*zip(days, amounts), (end_date, end_value)]
        ]
        low, high = (-0.95, 10) if rate is None else (rate - 1e-7, rate + 1e-7)
        assert (
            present_value(cash_flows, low) * present_value(cash_flows, high) < 0
        ) == (rate is not None)


def present_value(cash_flows, rate):
    return sum(amount / (1 + rate) ** years for years, amount in cash_flows)


def test_switch_matches_redemption_to_first_lump_sum_in_another_fund(spark, tmp_path):
    trades = [
        ("A", 0, "sell"),
        ("A", 0, "lumpsum"),
        ("C", 1, "lumpsum"),
        ("B", 1, "lumpsum"),
        ("C", 1, "sell"),
    ]
    trades += [("D", -7, "sell"), ("E", -8, "sell"), ("B", 2, "sell")]
    rows = [
        (code, "P", str(date(1970, 1, 1) + timedelta(day)), txn_type, "5")
        for code, day, txn_type in trades
    ]
    switches_df = queries.fund_switch_flows(
        spark, write_raw_folder(tmp_path, investor_transactions=rows)
    )
    assert_rows_equal(
        switches_df.select("from_code", "to_code"), [("A", "C"), ("C", "B"), ("D", "A")]
    )


def assert_estimates_within_tolerance(rows, exact_rows):
    """Assert that the estimate in the last column is within 5% or 2, whichever is larger, and other columns match."""
    exact_counts = {row[:-1]: row[-1] for row in exact_rows}
    assert Counter(row[:-1] for row in rows) == Counter(exact_counts.keys())
    assert all(
        abs(row[-1] - exact_counts[row[:-1]]) <= max(2, 0.05 * exact_counts[row[:-1]])
        for row in rows
    )


def test_approx_active_investors_within_tolerance(spark, sample):
    sql = """SELECT amfi_code, year(transaction_date) AS year, count(*), count(DISTINCT investor_id) FROM stated
                WHERE amfi_code IS NOT NULL AND investor_id IS NOT NULL GROUP BY CUBE (amfi_code, year)"""
    assert_estimates_within_tolerance(
        collect_rows(queries.approx_active_investors(spark, sample)),
        stated(sample, "clean_transactions", sql),
    )


def test_approx_column_cardinality_within_tolerance(spark, sample):
    sql = "SELECT dataset, column_name, count(value), count(DISTINCT value) FROM stated GROUP BY ALL"
    assert_estimates_within_tolerance(
        collect_rows(approx_column_cardinality(spark, sample)),
        stated(sample, "raw_cells", sql),
    )


def test_approx_quantiles_within_rank_tolerance(spark, sample):
    sql = "SELECT transaction_type, year(transaction_date), list(amount ORDER BY amount) FROM stated GROUP BY ALL"
    groups = {
        (txn_type, year): amounts
        for txn_type, year, amounts in stated(sample, "clean_transactions", sql)
    }
    for txn_type, year, n, *values in collect_rows(
        queries.approx_amount_quantiles(spark, sample)
    ):
        amounts = groups.pop((txn_type, year))
        assert n == len(amounts)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            low_rank = bisect_left(amounts, value)
            high_rank = bisect_right(amounts, value)
            assert (
                low_rank < high_rank
                and low_rank <= (quantile + 0.001) * n + 1
                and high_rank >= (quantile - 0.001) * n - 1
            )
    assert not groups


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    investor_sql = "CASE WHEN id % 200 = 0 THEN 'at the share' WHEN id % 260 = 1 THEN 'below it' ELSE string(id) END"
    df = spark.range(0, 400_000, 1, 4).selectExpr(
        f"{investor_sql} AS investor_id", "if(id < 9000, 'early', NULL) AS amfi_code"
    )
    key_counts = {row[:2]: row[2] for row in collect_rows(find_frequent_keys(df))}
    assert key_counts == pytest.approx(
        {("investor", "at the share"): 2000, ("fund", "early"): 9000}, abs=200
    )


def test_flow_cube_avoids_per_investor_state_and_scales_partitions_with_input_size(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    choices = [
        "ABCZ",
        [*"PQRSTU", None],
        ["01-01-2023", "01-01-2024"],
        ["sip", "redemption"],
        "123",
        "1",
        "1",
    ]
    trades = [
        tuple(map(rng.choice, [*choices, ["Goa", "Assam", None]])) for _ in range(150)
    ]
    master = [
        (code, "Fund", "House", category)
        for code, category in zip("ABC", ["Debt", "Debt", "Equity"])
    ]
    raw_dir = write_raw_folder(
        tmp_path / "raw 100%", fund_master=master, investor_transactions=trades
    )
    input_bytes = (
        (tmp_path / "raw 100%" / "investor_transactions.parquet").stat().st_size
    )
    monkeypatch.setattr(
        flows, "ROLL_UP_BYTES_PER_TASK", input_bytes // 20, raising=False
    )
    cube_df = queries.flow_cube(spark, raw_dir)
    rollup_plan, _, upstream_plan = get_explain_output(cube_df).partition(
        "Exchange hashpartitioning(investor_id"
    )
    assert "keys=[investor_id" not in rollup_plan
    assert int(re.search(r", (\d+)\)", upstream_plan)[1]) >= 20
    assert_rows_equal(cube_df, stated(raw_dir, "flow_cube"))
