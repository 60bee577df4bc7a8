"""Audits of cleaned prices: gaps, stale prices, restatements, spikes and reported returns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs
from fundloom.operators.joins import join_skewed
from fundloom.operators.series import CUMULATIVE_FRAME, window_by_date, lookup_as_of
from fundloom.plans.cleaning.performance import select_dated_metric
from fundloom.plans.cleaning.prices import FUND_KEY, FUND_DATE_KEY


def summarize_price_gaps(observations: DataFrame) -> DataFrame:
    """Return each fund's forward-filled day count, longest gap and longest run of unchanged prices."""
    gaps_and_runs = observations.selectExpr(
        *FUND_DATE_KEY,
        f"date_add(lag(date) {window_by_date(FUND_KEY)}, 1) AS gap_start",
        f"nav <=> lag(nav) {window_by_date(FUND_KEY)} AS unchanged",
        f"row_number() {window_by_date(FUND_KEY)} AS step",
    ).selectExpr(
        "*",
        "datediff(date, gap_start) AS gap_days",
        f"step - max(if(unchanged, NULL, step)) {window_by_date(FUND_KEY, CUMULATIVE_FRAME)} + 1 AS flat_run",
    )
    return gaps_and_runs.groupBy("amfi_code").agg(
        *exprs(
            "min(date) AS first_date",
            "max(date) AS last_date",
            "count(*) AS observed_days",
            "coalesce(sum(gap_days), 0) AS filled_days",
            "coalesce(max(gap_days), 0) AS longest_gap_days",
            "min_by(gap_start, if(gap_days > 0, struct(-gap_days, step), NULL)) AS gap_start",
            "bigint(max(flat_run)) AS longest_flat_run",
        )
    )


def find_restatements(quotes: DataFrame) -> DataFrame:
    """Return fund-days with conflicting quotes, and the relative change from the first quote to the last."""
    daily_stats = quotes.groupBy(*FUND_DATE_KEY).agg(
        *exprs(
            "count(*) AS n_quotes",
            "min_by(nav, line_no) AS first_nav",
            "max_by(nav, line_no) AS final_nav",
            "min(nav) < max(nav) AS disputed",
        )
    )
    return daily_stats.where("disputed").selectExpr(
        "* EXCEPT (disputed)", "final_nav / first_nav - 1 AS revision"
    )


def detect_price_spikes(
    observations: DataFrame, half_window: int = 3, factor: float = 2.0
) -> DataFrame:
    """Return prices more than `factor` times above or below their centered rolling median.

    The window covers the price itself and `half_window` observations on either side.
    """
    neighbor_exprs = [
        f"{func}(nav, {offset}) {window_by_date(FUND_KEY)}"
        for func in ("lag", "lead")
        for offset in range(1, half_window + 1)
    ]
    nav_columns = ", ".join(["nav", *(f"nav_{i}" for i in range(len(neighbor_exprs)))])
    return (
        observations.selectExpr(
            *FUND_DATE_KEY,
            "nav",
            *(f"{expr} AS nav_{i}" for i, expr in enumerate(neighbor_exprs)),
        )
        # Prefilter to compute fewer medians: a spike is at least as far from the window's min or max as from its median.
        .where(
            f"nav > {factor}D * least({nav_columns}) OR nav < greatest({nav_columns}) / {factor}D"
        )
        .selectExpr(
            *FUND_DATE_KEY,
            "nav",
            f"sort_array(array_compact(array({nav_columns}))) AS near",
        )
        .where("size(near) >= 3")
        .selectExpr(
            *FUND_DATE_KEY,
            "nav",
            "(near[(size(near) - 1) DIV 2] + near[size(near) DIV 2]) / 2 AS local_median",
        )
        .where(f"nav > {factor}D * local_median OR nav < local_median / {factor}D")
    )


def compare_reported_returns(
    performance: DataFrame, observations: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Compare each reported one-year return with the return computed from prices.

    Differences of more than `tolerance` percentage points are flagged as `mismatch`.
    """
    reported = select_dated_metric(performance, "return_1y")
    period_ends = reported.select("amfi_code", "as_of_date").distinct()
    lookup_dates = period_ends.selectExpr(
        "*", "explode(array(as_of_date, add_months(as_of_date, -12))) AS date"
    )
    prices = lookup_as_of(lookup_dates, observations, FUND_KEY, "nav").where(
        "nav IS NOT NULL AND date <= series_end"
    )
    computed = (
        prices.groupBy("amfi_code", "as_of_date")
        .agg(
            *exprs(
                "count(*) AS n_prices",
                "100 * (max_by(nav, date) / min_by(nav, date) - 1) AS computed_1y",
            )
        )
        .where("n_prices = 2")
    )
    return join_skewed(reported, computed, ["amfi_code", "as_of_date"]).selectExpr(
        "line_no",
        "amfi_code",
        "as_of_date",
        "return_1y AS reported_1y",
        "computed_1y",
        f"round(abs(return_1y - computed_1y), 6) > {tolerance}D AS mismatch",
    )
