"""Tests for fund price metrics against hand-computed results, including tie-breaking and boundary cases."""

import statistics
from datetime import date, timedelta

from fundloom.plans.cleaning import prices as price_cleaning
from fundloom.plans.funds import queries
from fundloom.plans.quality.queries import (
    nav_gap_report,
    nav_spikes,
    reconcile_reported_returns,
)
from tests.helpers import assert_rows_equal, write_raw_folder, stated


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def prices(code, navs: dict):
    return [(code, str(day(offset)), str(nav)) for offset, nav in navs.items()]


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(spark, tmp_path):
    history = prices("A", dict(enumerate([8, 10, 10, 5, 5, 10, 20, 10]))) + prices(
        "B", {0: 1, 1: 1, 2: 2}
    )
    history += prices("C", {0: 4, 9: 3})
    assert_rows_equal(
        queries.max_drawdown(spark, write_raw_folder(tmp_path, nav_history=history)),
        [
            ("A", 0.5, day(1), day(3), day(5)),
            ("B", 0.0, None, None, None),
            ("C", 0.25, day(0), day(9), None),
        ],
    )


def test_trailing_returns_clamp_start_date_to_end_of_shorter_month(spark, tmp_path):
    history = [
        ("A", "31-03-2021", "1"),
        ("A", "29-02-2024", "4"),
        ("A", "01-03-2024", "5"),
        ("A", "31-03-2024", "8"),
    ]
    assert_rows_equal(
        queries.trailing_returns(
            spark, write_raw_folder(tmp_path, nav_history=history)
        ),
        [("A", date(2024, 3, 31), 8.0, 100.0, 700.0, 700.0, 700.0, 100.0, None)],
    )


def test_forward_filled_days_count_as_zero_returns(spark, tmp_path):
    history = (
        prices("A", {0: 100, 10: 50, 20: 45, 40: 90})
        + prices("B", {0: 1, 30: 1})
        + prices("C", {0: 1, 29: 2})
    )
    returns = [-0.5, -0.1, 1.0] + [0.0] * 37
    mean = statistics.mean(returns) * 365
    volatility = statistics.stdev(returns) * 365**0.5
    assert_rows_equal(
        queries.fund_risk_metrics(
            spark, write_raw_folder(tmp_path, nav_history=history)
        ),
        [
            ("A", 40, mean, volatility, mean / volatility, 0.1),
            ("B", 30, 0.0, 0.0, None, 0.0),
        ],
    )


def test_rolling_volatility_returns_to_zero_after_spike_leaves_window(spark, tmp_path):
    raw_dir = write_raw_folder(
        tmp_path, nav_history=prices("A", {0: 0.1, 1: 1e9, 2: 0.1, 33: 0.1})
    )
    volatility_by_date = {
        row.date: row.volatility_30d
        for row in queries.rolling_nav_stats(spark, raw_dir).collect()
    }
    assert min(volatility_by_date) == day(30) and volatility_by_date[day(31)] > 0
    assert volatility_by_date[day(32)] == volatility_by_date[day(33)] == 0


def test_detects_gaps_flat_runs_and_spikes(spark, tmp_path):
    history = prices("A", {0: 5, 3: 5, 4: 5, 7: 50, 8: 6}) + prices("B", {0: 1, 1: 99})
    raw_dir = write_raw_folder(tmp_path, nav_history=history)
    assert_rows_equal(
        nav_gap_report(spark, raw_dir),
        [
            ("A", day(0), day(8), 5, 4, 2, day(1), 3),
            ("B", day(0), day(1), 2, 0, 0, None, 1),
        ],
    )
    assert_rows_equal(nav_spikes(spark, raw_dir), [("A", day(7), 50.0, 5.0)])


def test_reported_returns_are_reconciled_only_within_price_history(spark, tmp_path):
    reports = [
        ("29-02-2024", "11"),
        ("29-02-2024", "11.01"),
        ("01-03-2024", "10"),
        ("27-02-2024", "10"),
    ]
    raw_dir = write_raw_folder(
        tmp_path,
        nav_history=[
            ("A", "28-02-2023", "10"),
            ("A", "01-03-2023", "7"),
            ("A", "29-02-2024", "11"),
        ],
        scheme_performance=[
            ("A", as_of, None, None, None, reported) for as_of, reported in reports
        ],
    )
    assert_rows_equal(
        reconcile_reported_returns(spark, raw_dir).select("line_no", "mismatch"),
        [(1, False), (2, True)],
    )


def test_fund_lineage_links_renamed_funds_and_ignores_blank_names(spark, tmp_path):
    master = [
        ("3", "Alder"),
        ("1", " ALDER"),
        ("1", "Birch"),
        ("2", "birch"),
        ("4", " "),
        ("5", " "),
        (None, "Birch"),
    ]
    assert_rows_equal(
        queries.fund_lineage(spark, write_raw_folder(tmp_path, fund_master=master)),
        [
            *((code, "1", 3, "2") for code in "123"),
            ("4", "4", 1, "4"),
            ("5", "5", 1, "5"),
        ],
    )


def test_rolling_stats_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    history = [
        (f"F{n}", f"01-{month:02}-2024", str(n + month))
        for n in range(60)
        for month in (1, 2, 3)
    ]
    raw_dir = write_raw_folder(tmp_path, nav_history=history)
    input_bytes = (tmp_path / "nav_history.parquet").stat().st_size
    monkeypatch.setattr(
        price_cleaning, "FILL_BYTES_PER_TASK", input_bytes // 20, raising=False
    )
    stats_df = queries.rolling_nav_stats(spark, raw_dir)
    assert stats_df.rdd.getNumPartitions() >= 20
    assert_rows_equal(stats_df, stated(raw_dir, "rolling_nav_stats"))
