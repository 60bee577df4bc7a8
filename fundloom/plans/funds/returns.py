"""Return and risk metrics computed from each fund's NAV history.

Metrics are defined on the daily NAV. Where forward-filled days would only contribute zero returns, they are
counted rather than generated as rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from fundloom.functions.dates import month_index
from fundloom.functions.sql import exprs
from fundloom.operators.rows import deduplicate_keep_last
from fundloom.operators.series import CUMULATIVE_FRAME, UNBOUNDED_FRAME, window_by_date
from fundloom.plans.cleaning.prices import FUND_KEY, FUND_DATE_KEY
from fundloom.plans.warehouse.schema import RETURN_HORIZONS

DAYS_PER_YEAR = 365

# Log return for `move`, or null if NAV changes by a factor of 1.5 or more, which models treat as a data entry error.
FILTERED_LOG_RETURN = "if(abs(log1p(move)) < ln(1.5), log1p(move), NULL)"


def compute_monthly_returns(quotes: DataFrame) -> DataFrame:
    """Compute each fund's `monthly_return` between consecutive month ends, keyed by `month` index.

    Only the last quote of each month is needed, so the rest are dropped before the first shuffle.
    """
    with_month = quotes.selectExpr(
        "line_no", *FUND_DATE_KEY, "nav", f"{month_index('date')} AS month"
    )
    return (
        forward_fill_month_ends(
            deduplicate_keep_last(
                with_month, ["amfi_code", "month"], ["date", "line_no"]
            )
        )
        .selectExpr(
            "amfi_code",
            "month",
            "nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY month) - 1 AS monthly_return",
        )
        .where("monthly_return IS NOT NULL")
    )


def forward_fill_month_ends(monthly_closes: DataFrame) -> DataFrame:
    """Forward-fill each month's last observation across missing months, flagging the added rows as `filled`."""
    # A fund's final observation is kept only if it falls on the last day of its month.
    n_month_ends = f"coalesce(lead(month) {window_by_date(FUND_KEY)} - month, int(date = last_day(date)))"
    return (
        monthly_closes.selectExpr("*", f"{n_month_ends} AS month_ends")
        .where("month_ends > 0")
        .selectExpr("*", "explode(sequence(0, month_ends - 1)) AS age")
        .selectExpr(
            "* EXCEPT (month, month_ends, age)",
            "month + age AS month",
            "age > 0 AS filled",
        )
    )


def compute_price_changes(observations: DataFrame) -> DataFrame:
    """Add the return (`move`) and `days` since the previous observation; both are null for a fund's first row."""
    return observations.selectExpr(
        *FUND_DATE_KEY,
        "nav",
        f"nav / lag(nav) {window_by_date(FUND_KEY)} - 1 AS move",
        f"datediff(date, lag(date) {window_by_date(FUND_KEY)}) AS days",
    )


def compute_trailing_returns(observations: DataFrame) -> DataFrame:
    """Compute trailing returns in percent as of each fund's latest date, annualized for horizons over a year."""
    with_as_of_date = observations.selectExpr(
        *FUND_DATE_KEY, "nav", "max(date) OVER (PARTITION BY amfi_code) AS as_of_date"
    )
    return_exprs = []
    for name, months in RETURN_HORIZONS.items():
        growth = f"max_by(nav, date) / max_by(nav, if(date <= add_months(as_of_date, -{months}), date, NULL))"
        return_exprs.append(
            f"100 * (power({growth}, 12 / {max(months, 12)}) - 1) AS {name}"
        )
    return with_as_of_date.groupBy("amfi_code", "as_of_date").agg(
        *exprs("max_by(nav, date) AS nav", *return_exprs)
    )


def compute_risk_metrics(observations: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each fund's annualized return, volatility, Sharpe ratio (risk-free rate 0) and one-day 95% VaR."""
    window_spec = "PARTITION BY amfi_code ORDER BY move"
    ranked_returns = (
        compute_price_changes(observations)
        .where("move IS NOT NULL")
        .selectExpr(
            "amfi_code",
            "move",
            f"sum(days) OVER ({window_spec} {UNBOUNDED_FRAME}) AS n_returns",
            f"sum(days - 1) OVER ({window_spec} {UNBOUNDED_FRAME}) AS n_filled",
            f"row_number() OVER ({window_spec}) AS place",
        )
    )
    # The zero returns of forward-filled days sort right after the losses, so offset non-negative ranks by `n_filled`.
    is_5th_percentile = "place + if(move < 0, 0, n_filled) = (n_returns + 19) DIV 20"
    sum_of_squares = (
        "count(*) * (var_pop(move) + avg(move) * avg(move) * n_filled / n_returns)"
    )
    return (
        ranked_returns.where(f"n_returns >= {min_returns}")
        .groupBy("amfi_code", "n_returns", "n_filled")
        .agg(
            *exprs(
                f"sum(move) / n_returns * {DAYS_PER_YEAR} AS annual_return",
                f"sqrt(try_divide({sum_of_squares}, n_returns - 1) * {DAYS_PER_YEAR}) AS annual_volatility",
                f"0 - sum(if({is_5th_percentile}, move, 0D)) AS var_95",
            )
        )
        .selectExpr(
            "* EXCEPT (n_filled, var_95)",
            "try_divide(annual_return, annual_volatility) AS sharpe_ratio",
            "var_95",
        )
    )


def compute_max_drawdowns(observations: DataFrame) -> DataFrame:
    """Compute each fund's maximum drawdown with its peak, trough and recovery dates."""
    drawdowns = (
        observations.selectExpr(
            *FUND_DATE_KEY,
            "nav",
            f"max(nav) {window_by_date(FUND_KEY, CUMULATIVE_FRAME)} AS peak",
        )
        .selectExpr("*", "struct(nav / peak - 1 AS change, date, peak) AS fall")
        .selectExpr(
            *FUND_DATE_KEY,
            "nav",
            f"min(if(nav < peak, fall, NULL)) {window_by_date(FUND_KEY, UNBOUNDED_FRAME)} AS worst",
        )
    )
    return drawdowns.groupBy("amfi_code").agg(
        *exprs(
            "coalesce(max(-worst.change), 0D) AS max_drawdown",
            "min(if(nav = worst.peak, date, NULL)) AS peak_date",
            "min(worst.date) AS trough_date",
            "min(if(date > worst.date AND nav >= worst.peak, date, NULL)) AS recovery_date",
        )
    )


def compute_rolling_metrics(daily_nav: DataFrame, days: int = 30) -> DataFrame:
    """Compute the rolling mean NAV, return and daily volatility for each date with `days` days of prior history.

    Spark re-aggregates a sliding frame for every row, so this aggregates short blocks (5 days for a 30-day
    window) and combines their statistics. Unlike running sums, this leaves no floating-point error behind once
    an outlier has left the window.
    """
    block_size = max(
        divisor for divisor in range(1, math.isqrt(days) + 1) if days % divisor == 0
    )
    block_window = window_by_date(
        FUND_KEY, f"ROWS BETWEEN {block_size - 1} PRECEDING AND CURRENT ROW"
    )
    offsets = range(0, days, block_size)
    block_stats = {
        "level": "avg(nav)",
        "mean": "avg(move)",
        "variance": "var_pop(move)",
    }

    def average_blocks(template: str) -> str:
        return f"({' + '.join(template.format(offset) for offset in offsets)}) / {len(offsets)}"

    variance = average_blocks("variance_{0} + (mean_{0} - mean) * (mean_{0} - mean)")
    return (
        daily_nav.selectExpr(
            *FUND_DATE_KEY,
            "nav",
            f"nav / lag(nav) {window_by_date(FUND_KEY)} - 1 AS move",
        )
        .selectExpr(
            *FUND_DATE_KEY,
            "nav",
            *(f"{expr} {block_window} AS {name}" for name, expr in block_stats.items()),
        )
        .selectExpr(
            *FUND_DATE_KEY,
            f"nav / lag(nav, {days}) {window_by_date(FUND_KEY)} - 1 AS change",
            *(
                f"lag({name}, {offset}) {window_by_date(FUND_KEY)} AS {name}_{offset}"
                for name in block_stats
                for offset in offsets
            ),
        )
        .where("change IS NOT NULL")
        .selectExpr("*", f"{average_blocks('mean_{0}')} AS mean")
        .selectExpr(
            *FUND_DATE_KEY,
            f"{average_blocks('level_{0}')} AS avg_nav_{days}d",
            f"change AS return_{days}d",
            f"sqrt({variance} * {days} / {days - 1}) AS volatility_{days}d",
        )
    )
