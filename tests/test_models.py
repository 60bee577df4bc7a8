"""Evaluate the models on held-out data."""

from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundloom.functions.solvers import closest_mixes
from fundloom.plans.funds.queries import fund_style_weights
from fundloom.plans.inputs import FundData
from fundloom.plans.models import queries
from fundloom.plans.models.forecasts import (
    forecast_return_intervals,
    compute_sip_forecasts,
)
from fundloom.plans.models.lapses import predict_lapses
from fundloom.plans.models.risk_grades import predict_risk_grades
from tests.helpers import assert_rows_equal, write_raw_folder, collect_rows, stated

CUTOFF_DATE = date(2025, 9, 30)


@pytest.fixture
def data(spark, data_root):
    return FundData(spark, data_root / "sf0.01")


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def to_tuples(pdf, *columns):
    return [
        tuple(None if value != value else value for value in row)
        for row in pdf[list(columns)].itertuples(index=False)
    ]


def test_lapse_predictions_meet_auc_and_calibration_targets_without_leakage(data):
    predictions = to_pandas(predict_lapses(data.transactions, CUTOFF_DATE))
    sql = """SELECT investor_id, amfi_code, count(*) FILTER (transaction_date <= '2025-09-30'),
                    NOT bool_or(transaction_date BETWEEN '2025-10-01' AND '2025-12-31')
                FROM stated WHERE transaction_type = 'SIP' AND investor_id IS NOT NULL AND amfi_code IS NOT NULL
                GROUP BY ALL HAVING bool_or(transaction_date BETWEEN '2025-09-01' AND '2025-09-30')"""
    assert_rows_equal(
        to_tuples(predictions, *predictions.columns[:4]),
        stated(data.path, "clean_transactions", sql),
    )
    n_lapsed = predictions.lapsed.sum()
    auc = (
        predictions.lapse_probability.rank()[predictions.lapsed].mean()
        - (n_lapsed + 1) / 2
    ) / (len(predictions) - n_lapsed)
    assert auc >= 0.65
    assert predictions.lapse_probability.mean() == pytest.approx(
        predictions.lapsed.mean(), abs=0.04
    )

    score_columns = ("investor_id", "amfi_code", "lapse_probability")
    past_only_df = predict_lapses(
        data.transactions.where(F.col("transaction_date") <= CUTOFF_DATE), CUTOFF_DATE
    )
    assert_rows_equal(
        past_only_df.select(*score_columns), to_tuples(predictions, *score_columns)
    )


def test_sip_forecasts_beat_yearly_mean_baseline_without_leakage(data):
    forecasts = to_pandas(compute_sip_forecasts(data.transactions, CUTOFF_DATE))
    sql = """SELECT amfi_code, date_trunc('month', transaction_date)::DATE, sum(amount) FROM stated
                WHERE transaction_type = 'SIP' AND amfi_code IS NOT NULL GROUP BY ALL"""
    totals = pd.Series(
        {
            (code, month): total
            for code, month, total in stated(data.path, "clean_transactions", sql)
        }
    )
    past_year = (
        totals[[date(2024, 10, 1) <= month <= CUTOFF_DATE for _, month in totals.index]]
        .groupby(level=0)
        .sum()
    )
    assert forecasts.amfi_code.value_counts().to_dict() == dict.fromkeys(
        past_year.index, 3
    )
    assert list(forecasts.actual_amount) == pytest.approx(
        [totals.get(key, 0) for key in to_tuples(forecasts, "amfi_code", "month_start")]
    )

    def compute_error(predicted):
        return np.abs(np.sqrt(predicted) - np.sqrt(forecasts.actual_amount)).sum()

    assert compute_error(forecasts.forecast_amount) <= 0.85 * compute_error(
        forecasts.amfi_code.map(past_year) / 12
    )

    forecast_columns = ("amfi_code", "month_start", "forecast_amount")
    past_only_df = compute_sip_forecasts(
        data.transactions.where(F.col("transaction_date") <= CUTOFF_DATE), CUTOFF_DATE
    )
    assert_rows_equal(
        past_only_df.select(*forecast_columns), to_tuples(forecasts, *forecast_columns)
    )


def test_return_intervals_have_90_percent_coverage_without_leakage(data):
    intervals = to_pandas(forecast_return_intervals(data.observations))
    sql = """SELECT amfi_code, date, lead(nav) OVER (PARTITION BY amfi_code ORDER BY date) / nav - 1
                FROM (SELECT *, date - min(date) OVER (PARTITION BY amfi_code) AS age FROM stated)
                WHERE date = last_day(date) AND age >= 90"""
    assert_rows_equal(
        to_tuples(intervals, *intervals.columns[:3]),
        stated(data.path, "daily_nav", sql),
    )
    assert (intervals.low_return <= intervals.high_return).all() and np.isfinite(
        intervals.high_return
    ).all()
    labeled = intervals.dropna()

    def compute_interval_loss(low, high):
        miss_distance = np.maximum(low - labeled.actual_return, 0) + np.maximum(
            labeled.actual_return - high, 0
        )
        return np.minimum(high - low + 20 * miss_distance, 1).mean()

    assert (
        0.85
        <= labeled.actual_return.between(labeled.low_return, labeled.high_return).mean()
        <= 0.95
    )
    assert compute_interval_loss(
        labeled.low_return, labeled.high_return
    ) <= 0.9 * compute_interval_loss(-0.06, 0.06)

    interval_columns = ("amfi_code", "month_end", "low_return", "high_return")
    perturbed_df = data.observations.withColumn(
        "nav", F.expr("if(date > '2023-06-30', nav + day(date), nav)")
    )
    early_intervals = intervals[intervals.month_end <= date(2023, 6, 30)]
    assert_rows_equal(
        forecast_return_intervals(perturbed_df)
        .where("month_end <= '2023-06-30'")
        .select(*interval_columns),
        to_tuples(early_intervals, *interval_columns),
    )


def test_risk_grades_beat_majority_class_baseline_without_label_leakage(data):
    predictions = to_pandas(predict_risk_grades(data.observations, data.funds))
    labeled = predictions.dropna()
    assert set(predictions.predicted_grade) <= set(labeled.stated_grade)
    majority_class_share = labeled.stated_grade.value_counts(normalize=True).max()
    assert (
        labeled.predicted_grade == labeled.stated_grade
    ).mean() >= majority_class_share + 0.2

    unique_label_predictions = to_pandas(
        predict_risk_grades(
            data.observations, data.funds.withColumn("risk_grade", F.col("amfi_code"))
        )
    )
    assert (
        unique_label_predictions.predicted_grade
        != unique_label_predictions.stated_grade
    ).all()


def test_fund_is_reported_when_no_other_fund_is_labeled(spark, tmp_path):
    prices = [
        ("A", "01-01-2024", "1"),
        ("A", "01-03-2024", "1"),
        ("B", "01-01-2024", "1"),
        ("B", "29-02-2024", "1"),
    ]
    raw_dir = write_raw_folder(
        tmp_path,
        nav_history=prices,
        fund_master=[("A", "a", "h", "c", "s", "Low"), ("B",)],
    )
    assert collect_rows(queries.risk_grade_model(spark, raw_dir)) == [
        ("A", 60, "Low", None)
    ]


def test_two_labeled_funds_are_enough_to_predict_all_grades(spark, tmp_path):
    prices = [
        (f"{n:02}", day, "1") for n in range(21) for day in ("01-01-2024", "01-04-2024")
    ]
    master_rows = [
        (f"{n:02}", "a", "h", "c", "s", {0: "Low", 10: "High"}.get(n))
        for n in range(21)
    ]
    grades = queries.risk_grade_model(
        spark, write_raw_folder(tmp_path, nav_history=prices, fund_master=master_rows)
    ).collect()
    assert (
        all(row.predicted_grade not in (None, row.stated_grade) for row in grades)
        and len(grades) == 21
    )


def test_investor_segments_are_compact_and_converged(spark, data):
    investors = to_pandas(queries.investor_segments(spark, data.path))
    sql = """SELECT investor_id, count(*), sum(amount), avg((transaction_type = 'SIP')::INT),
                    avg((transaction_type = 'REDEMPTION')::INT)
                FROM stated WHERE investor_id IS NOT NULL GROUP BY ALL"""
    assert_rows_equal(
        to_tuples(investors, *investors.columns[:5]),
        stated(data.path, "clean_transactions", sql),
    )
    features = np.c_[
        np.log1p(investors[["n_transactions", "total_amount"]]),
        investors[["sip_share", "redemption_share"]],
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[investors.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == investors.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), investors.segment].sum()
        <= 0.5 * (features**2).sum()
    )


def brute_force_min_error(differences: np.ndarray) -> float:
    """Return the minimum RMSE by solving every column subset and discarding solutions with negative weights."""
    errors = []
    for size in range(1, differences.shape[1] + 1):
        for first, *others in combinations(range(differences.shape[1]), size):
            base = differences[:, first]
            directions = differences[:, others] - differences[:, [first]]
            weights = np.linalg.lstsq(directions, -base, rcond=None)[0]
            if (weights >= 0).all() and weights.sum() <= 1:
                errors.append(np.sqrt(np.mean((base + directions @ weights) ** 2)))
    return min(errors)


def test_mix_solver_handles_duplicate_columns_exact_fits_and_extreme_scales():
    rng = np.random.default_rng(4)
    problems = [
        rng.normal(size=(6, 4)) * 10.0 ** rng.integers(-4, 3, size=4)
        for _ in range(200)
    ]
    problems += [
        np.c_[p, sign * p[:, 0]] for p in problems[:30] for sign in (1, -1)
    ] + [np.zeros((6, 2))]
    for problem, fit in zip(
        problems, closest_mixes(pa.array([p.T.tolist() for p in problems])).to_pylist()
    ):
        assert min(fit["weights"]) >= 0 and sum(fit["weights"]) == pytest.approx(1)
        assert fit["error"] == pytest.approx(
            brute_force_min_error(problem), rel=1e-6, abs=1e-9
        )


def test_style_weights_minimize_tracking_error_over_benchmarks_covering_fund_history(
    spark, data
):
    sql = (
        "SELECT amfi_code, category, date, move FROM stated WHERE category IS NOT NULL"
    )
    returns = pd.DataFrame(
        stated(data.path, "listed_monthly_returns", sql),
        columns=["code", "category", "date", "move"],
    )
    benchmarks = returns.pivot_table(
        index="date", columns="category", values="move", aggfunc="median"
    )
    styles_by_fund = dict(
        list(to_pandas(fund_style_weights(spark, data.path)).groupby("amfi_code"))
    )
    assert set(styles_by_fund) == {
        code for code, n in returns.code.value_counts().items() if n >= 24
    }
    for code, rows in styles_by_fund.items():
        fund_returns = returns[returns.code == code].set_index("date").move
        differences = (
            benchmarks.loc[fund_returns.index].dropna(axis=1).sub(fund_returns, axis=0)
        )
        assert sorted(rows.style_category) == list(differences.columns) and set(
            rows.n_months
        ) == {len(fund_returns)}
        actual_error = np.sqrt(
            np.mean((differences @ rows.set_index("style_category").weight) ** 2)
        )
        assert [actual_error, *rows.tracking_error] == pytest.approx(
            [brute_force_min_error(differences.to_numpy())] * (len(rows) + 1)
        )


def test_only_injected_anomalies_are_flagged_for_review(spark, tmp_path):
    def make_transaction(investor, amount, units=None, price=10):
        return (
            "F",
            investor,
            "02-01-2024",
            "SIP",
            str(amount),
            str(units or amount / price),
            str(price),
        )

    normal_rows = [make_transaction("small", 100 + n) for n in range(40)] + [
        make_transaction("large", 90_000 + n) for n in range(40)
    ]
    anomalous_rows = [
        make_transaction("small", 90_000),
        make_transaction("large", 90_000, price=13),
        make_transaction("small", 110, units=99),
    ]
    rows = [*anomalous_rows, *normal_rows, (None, None, "02-01-2024", "SIP", "5")]
    raw_dir = write_raw_folder(
        tmp_path, nav_history=[("F", "01-01-2024", "10")], investor_transactions=rows
    )
    scores = queries.transaction_anomaly_scores(spark, raw_dir).collect()
    assert len(scores) == len(rows)
    reasons = {row.line_no: row.main_reason for row in scores if row.needs_review}
    assert reasons == {1: "investor_amount", 2: "price_off_nav", 3: "booking_mismatch"}
