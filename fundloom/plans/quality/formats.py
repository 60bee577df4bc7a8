"""Audits of how raw text values are parsed, to detect upstream format changes early."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs, identifier, literal
from fundloom.functions.text import as_code, as_date, as_number, as_written
from fundloom.functions.vocabulary import normalize_expense_ratio, parse_expense_ratio
from fundloom.plans.cleaning.master import MASTER_ROLES
from fundloom.plans.cleaning.performance import conform_performance, find_return_columns
from fundloom.plans.cleaning.transactions import TRANSACTION_ROLES
from fundloom.sources.roles import ROLES, conform

_CONFORMERS = {
    "fund_master": partial(conform, roles=MASTER_ROLES),
    "investor_transactions": partial(conform, roles=TRANSACTION_ROLES),
    "nav_history": partial(conform, roles=ROLES["history"]),
    "scheme_performance": conform_performance,
}
_DATE_ROLES = ("date", "transaction_date", "as_of_date")
_NUMBER_ROLES = ("nav", "amount", "units", "price", "aum")


def summarize_date_formats(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count and range of parsed dates per dataset and format pattern, such as `99-a-9999`."""
    value_counts = (
        _unpivot_role_columns(datasets, lambda role: role in _DATE_ROLES)
        .groupBy("dataset", "text")
        .count()
    )
    pattern = (
        "regexp_replace(translate(text, '012345678', '999999999'), '[A-Za-z]+', 'a')"
    )
    return (
        value_counts.selectExpr(
            "dataset", f"{pattern} AS spelling", f"{as_date('text')} AS date", "count"
        )
        .groupBy("dataset", "spelling")
        .agg(
            *exprs(
                "sum(count) AS n_rows",
                "sum(if(date IS NULL, 0, count)) AS n_dates",
                "min(date) AS first_date",
                "max(date) AS last_date",
            )
        )
    )


def summarize_numeric_ranges(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count and range of parsed values per numeric column, and the count of values that failed to parse."""
    raw_values = _unpivot_role_columns(
        datasets,
        lambda role: role in _NUMBER_ROLES or bool(find_return_columns([role])),
    )
    return (
        raw_values.selectExpr("*", f"{as_number('text')} AS number")
        .groupBy("dataset", "role")
        .agg(
            *exprs(
                "count(number) AS n_numbers",
                "count(text) - count(number) AS n_unreadable",
                "min(number) AS lowest",
                "max(number) AS highest",
            )
        )
    )


def find_untrimmed_codes(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the raw codes that change when trimmed, with the trimmed code (null if blank) and row count."""
    value_counts = (
        _unpivot_role_columns(datasets, lambda role: role == "amfi_code")
        .groupBy("dataset", "text")
        .count()
    )
    codes = value_counts.selectExpr(
        "dataset",
        "text AS raw_code",
        f"{as_code('text')} AS amfi_code",
        "count AS n_rows",
    )
    return codes.where("NOT raw_code <=> amfi_code")


def summarize_expense_ratio_normalization(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw expense ratio with its normalized value, the `treatment` applied and its row count."""
    value_counts = (
        conform_performance(raw_df)
        .groupBy(*exprs(f"{as_written('expense_ratio')} AS raw_value"))
        .count()
    )
    treatment = """CASE WHEN raw_value IS NULL THEN 'missing'
                        WHEN stated IS NULL THEN 'unreadable'
                        WHEN expense_ratio IS NULL THEN 'out_of_band'
                        WHEN expense_ratio = stated THEN 'kept'
                        ELSE 'rescaled' END"""
    return (
        value_counts.selectExpr("*", f"{parse_expense_ratio('raw_value')} AS stated")
        .selectExpr("*", f"{normalize_expense_ratio('stated')} AS expense_ratio")
        .selectExpr(
            "raw_value", "expense_ratio", f"{treatment} AS treatment", "count AS n_rows"
        )
    )


def _unpivot_role_columns(
    datasets: Mapping[str, DataFrame], role_filter: Callable[[str], bool]
) -> DataFrame:
    """Unpivot the columns matching `role_filter` into (`dataset`, `role`, `text`) rows; `text` is null if missing."""
    dfs = []
    for dataset, raw_df in datasets.items():
        conformed = _CONFORMERS[dataset](raw_df)
        if roles := [
            identifier(role) for role in conformed.columns if role_filter(role)
        ]:
            unpivoted = conformed.unpivot([], roles, "role", "text")
            dfs.append(
                unpivoted.selectExpr(
                    f"{literal(dataset)} AS dataset",
                    "role",
                    f"{as_written('text')} AS text",
                )
            )
    return reduce(DataFrame.union, dfs)
