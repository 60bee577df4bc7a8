"""Standard reports over the star schema.

Year and month are derived from the YYYYMMDD date key. The date dimension covers every fact, so joining it would
produce the same rows at a higher cost. Rankings break ties by key so that results are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import (
    date_from_key,
    month_from_date_key,
    year_from_date_key,
)
from fundloom.functions.sql import exprs
from fundloom.functions.sums import sum_where
from fundloom.functions.vocabulary import (
    IS_REDEMPTION,
    IS_SIP,
    MAX_EXPENSE_RATIO,
    MIN_EXPENSE_RATIO,
)
from fundloom.operators.rows import block_filter_pushdown

_YEAR = f"{year_from_date_key('date_id')} AS year"
_MONTH = f"{month_from_date_key('date_id')} AS month"


def top_funds_by_aum(fact_aum: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top funds by peak AUM across all dates. Dashboards expect the peak in a column named `latest_aum`."""
    peak_aum_df = fact_aum.groupBy("amfi_code").agg(
        F.max("aum_value").alias("latest_aum")
    )
    return peak_aum_df.orderBy(F.desc("latest_aum"), "amfi_code").limit(limit)


def top_funds_by_latest_aum(fact_aum: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top funds by AUM as of each fund's latest reporting date."""
    latest_aum_df = fact_aum.groupBy("amfi_code").agg(
        *exprs(
            f"{date_from_key('max(date_id)')} AS as_of_date",
            "max_by(aum_value, date_id) AS latest_aum",
        )
    )
    return latest_aum_df.orderBy(F.desc("latest_aum"), "amfi_code").limit(limit)


def monthly_avg_nav(fact_nav: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Return each listed fund's average NAV per month, weighting filled and observed days equally."""
    return _aggregate_by_fund_month(fact_nav, dim_fund, "avg(nav) AS avg_nav").orderBy(
        "amfi_code", "year", "month"
    )


def monthly_nav_volatility(
    fact_nav: DataFrame, dim_fund: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the fund-months with the highest sample standard deviation of NAV, for listed funds only."""
    monthly_df = _aggregate_by_fund_month(
        fact_nav, dim_fund, "stddev_samp(nav) AS nav_volatility"
    )
    # Treat values that match to eleven digits as ties: they differ only due to floating-point summation order.
    sort_key = F.expr("rint(log1p(nav_volatility) * 1e11)")
    return monthly_df.orderBy(sort_key.desc(), "amfi_code", "year", "month").limit(
        limit
    )


def _aggregate_by_fund_month(
    fact_nav: DataFrame, dim_fund: DataFrame, agg_expr: str
) -> DataFrame:
    monthly_df = fact_nav.groupBy(*exprs("amfi_code", _YEAR, _MONTH)).agg(
        F.expr(agg_expr)
    )
    return monthly_df.join(dim_fund.select("amfi_code"), "amfi_code")


def sip_totals_by_year(fact_transactions: DataFrame) -> DataFrame:
    """Return the total SIP amount for each year with at least one transaction of any type."""
    totals_df = fact_transactions.groupBy(F.expr(_YEAR)).agg(
        F.expr(f"{sum_where(IS_SIP)} AS total_sip")
    )
    return totals_df.orderBy("year")


def sip_growth_by_year(fact_transactions: DataFrame) -> DataFrame:
    """Return yearly SIP totals with year-over-year growth, which is null if the prior year is missing or zero."""
    totals_df = sip_totals_by_year(fact_transactions)
    # Emit each total twice: once for its own year and once as the baseline for the next year.
    stacked_df = totals_df.selectExpr(
        "stack(2, year, total_sip, NULL, year + 1, NULL, total_sip) AS (year, own, base)"
    )
    growth_df = stacked_df.groupBy("year").agg(
        *exprs(
            "max(own) AS total_sip", "try_divide(max(own), max(base)) - 1 AS yoy_growth"
        )
    )
    return growth_df.where("total_sip IS NOT NULL").orderBy("year")


def transactions_by_state(fact_transactions: DataFrame) -> DataFrame:
    """Return the transaction count and gross amount per state, sorted by amount descending."""
    state_totals_df = fact_transactions.groupBy("state").agg(
        F.count("*").alias("transaction_count"), F.sum("amount").alias("total_amount")
    )
    return state_totals_df.orderBy(F.desc("total_amount"), "state")


def monthly_redemptions(fact_transactions: DataFrame) -> DataFrame:
    """Return the total redemption amount for each month with at least one redemption."""
    by_month = fact_transactions.where(IS_REDEMPTION).groupBy(*exprs(_YEAR, _MONTH))
    return by_month.agg(F.sum("amount").alias("redemption_total")).orderBy(
        "year", "month"
    )


def funds_in_expense_band(
    fact_performance: DataFrame,
    low: float = MIN_EXPENSE_RATIO,
    high: float = MAX_EXPENSE_RATIO,
) -> DataFrame:
    """Return each fund's row count and minimum expense ratio within [`low`, `high`], sorted by ratio ascending."""
    in_band_df = block_filter_pushdown(fact_performance, "expense_ratio").where(
        F.col("expense_ratio").between(low, high)
    )
    fund_expenses_df = in_band_df.groupBy("amfi_code").agg(
        F.min("expense_ratio").alias("expense_ratio"),
        F.count("*").alias("performance_rows"),
    )
    return fund_expenses_df.orderBy("expense_ratio", "amfi_code")


def top_funds_by_1y_return(fact_performance: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top funds by average reported one-year return, with nulls last."""
    avg_returns_df = fact_performance.groupBy("amfi_code").agg(
        F.avg("return_1y").alias("avg_1y_return")
    )
    return avg_returns_df.orderBy(F.desc("avg_1y_return"), "amfi_code").limit(limit)


def expense_by_fund_house(
    fact_performance: DataFrame, dim_fund: DataFrame
) -> DataFrame:
    """Return each fund house's expense ratio averaged over performance rows (not funds), sorted ascending."""
    fund_totals_df = fact_performance.groupBy("amfi_code").agg(
        *exprs("sum(expense_ratio) AS total", "count(expense_ratio) AS n")
    )
    by_fund_house = fund_totals_df.join(
        dim_fund.select("amfi_code", "fund_house"), "amfi_code"
    ).groupBy("fund_house")
    avg_expenses_df = by_fund_house.agg(
        F.expr("try_divide(sum(total), sum(n)) AS avg_expense_ratio")
    )
    return avg_expenses_df.orderBy("avg_expense_ratio", "fund_house")


def performance_anomalies(fact_performance: DataFrame) -> DataFrame:
    """Count anomalous performance rows per fund, sorted by count descending."""
    counts_df = fact_performance.groupBy("amfi_code").agg(
        F.expr("count_if(anomaly_flag = 1) AS anomaly_count")
    )
    return counts_df.where("anomaly_count > 0").orderBy(
        F.desc("anomaly_count"), "amfi_code"
    )


# Maps each standard report to its input tables.
STANDARD_REPORTS: dict[Callable[..., DataFrame], tuple[str, ...]] = {
    top_funds_by_aum: ("fact_aum",),
    monthly_avg_nav: ("fact_nav", "dim_fund"),
    sip_totals_by_year: ("fact_transactions",),
    transactions_by_state: ("fact_transactions",),
    funds_in_expense_band: ("fact_performance",),
    top_funds_by_1y_return: ("fact_performance",),
    monthly_nav_volatility: ("fact_nav", "dim_fund"),
    monthly_redemptions: ("fact_transactions",),
    expense_by_fund_house: ("fact_performance", "dim_fund"),
    performance_anomalies: ("fact_performance",),
}


def build_standard_reports(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the ten standard reports from the same `tables`, keyed by report name."""
    return {
        report.__name__: report(*(tables[name] for name in names))
        for report, names in STANDARD_REPORTS.items()
    }
