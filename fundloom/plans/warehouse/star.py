"""Build the star-schema tables from cleaned data, preserving the input row order.

A warehouse load first assigns a surrogate key to the cleaned rows and passes its column name in `keep`. Reports
that run directly on cleaned data do not need the key and skip the cost of generating it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from fundloom.functions.dates import MONTH_NAMES, WEEKDAY_NAMES, date_key, date_from_key
from fundloom.functions.sql import identifier, literals
from fundloom.operators.rows import deduplicate_keep_last
from fundloom.plans.cleaning.performance import select_dated_metric, find_return_columns
from fundloom.plans.warehouse.schema import RETURN_HORIZONS


def dim_fund(funds: DataFrame, performance: DataFrame | None) -> DataFrame:
    """Return the listed funds with their latest expense ratio and latest AUM, each selected independently."""
    dim_df = funds.withColumnRenamed("scheme_name", "fund_name")
    for metric in ("expense_ratio", "aum"):
        if performance is None:
            dim_df = dim_df.selectExpr("*", f"double(NULL) AS {metric}")
        else:
            latest_df = deduplicate_keep_last(
                select_dated_metric(performance, metric),
                ["amfi_code"],
                ["as_of_date", "line_no"],
            )
            dim_df = dim_df.join(
                latest_df.select("amfi_code", metric), "amfi_code", "left"
            )
    return dim_df


def dim_date(facts: Sequence[DataFrame], fiscal_start_month: int = 1) -> DataFrame:
    """Return one row per day from the earliest to the latest `date_id` in `facts`. Uses ISO weeks; Monday is weekday 0."""
    date_keys_df = reduce(DataFrame.union, (fact.select("date_id") for fact in facts))
    bounds_df = date_keys_df.selectExpr(
        f"{date_from_key('min(date_id)')} AS first_date",
        f"{date_from_key('max(date_id)')} AS last_date",
    )
    days_df = bounds_df.selectExpr(
        "explode(sequence(unix_date(first_date), unix_date(last_date))) AS day_no"
    )
    return days_df.selectExpr("date_from_unix_date(day_no) AS date").selectExpr(
        f"{date_key('date')} AS date_id",
        "date",
        "year(date) AS year",
        f"concat('Q', pmod(month(date) - {fiscal_start_month}, 12) DIV 3 + 1) AS quarter",
        "month(date) AS month",
        f"elt(month(date), {literals(MONTH_NAMES)}) AS month_name",
        "day(date) AS day",
        "weekday(date) AS weekday",
        f"elt(weekday(date) + 1, {literals(WEEKDAY_NAMES)}) AS weekday_name",
        "weekofyear(date) AS week_of_year",
    )


def fact_nav(daily_nav: DataFrame, *keep: str) -> DataFrame:
    """Return the daily NAV rows with their date key."""
    return daily_nav.selectExpr(
        *keep,
        "amfi_code",
        f"{date_key('date')} AS date_id",
        "nav",
        source_column_expr(daily_nav),
    )


def source_column_expr(prices: DataFrame) -> str:
    """Return the SQL expression for `source`: the first column whose name contains "source", or null if none does."""
    source_expr = next(
        (identifier(name) for name in prices.columns if "source" in name.lower()),
        "string(NULL)",
    )
    return f"{source_expr} AS source"


def fact_transactions(transactions: DataFrame, *keep: str) -> DataFrame:
    """Return the valid transactions with their date key."""
    value_columns = (
        "transaction_type",
        "amount",
        "units",
        "price",
        "state",
        "kyc_status",
        "investor_id",
    )
    return transactions.selectExpr(
        *keep, "amfi_code", f"{date_key('transaction_date')} AS date_id", *value_columns
    )


def fact_performance(performance: DataFrame, *keep: str) -> DataFrame:
    """Return all performance rows with their date key, flagging those missing a return or a valid expense ratio."""
    return_columns = find_return_columns(performance.columns)
    metrics_df = performance.selectExpr(
        *keep,
        "amfi_code",
        f"{date_key('as_of_date')} AS date_id",
        *(
            f"{_horizon_column_expr(return_columns, horizon)} AS {horizon}"
            for horizon in RETURN_HORIZONS
        ),
        "expense_ratio",
        "aum",
    )
    has_null_metric = " OR ".join(
        f"{name} IS NULL" for name in (*RETURN_HORIZONS, "expense_ratio")
    )
    return metrics_df.selectExpr("*", f"int({has_null_metric}) AS anomaly_flag")


def fact_aum(aum_points: DataFrame, *keep: str) -> DataFrame:
    """Return one AUM value per fund and date key."""
    return aum_points.selectExpr(
        *keep, "amfi_code", f"{date_key('as_of_date')} AS date_id", "aum AS aum_value"
    )


def _horizon_column_expr(return_columns: Sequence[str], horizon: str) -> str:
    """Resolve a horizon's column: the exact name (`return_1y`), else the first like `1Y %` or `Return (1 year)`, else null."""
    length, unit = horizon[-2:]
    matches = [
        name
        for name in return_columns
        if re.search(rf"(?<![\d.]){length}[ _-]?{unit}", name.lower())
    ]
    return (
        horizon
        if horizon in matches
        else identifier(matches[0]) if matches else "double(NULL)"
    )
