"""Clean the metrics that funds report: returns, expense ratio and assets under management (AUM)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from fundloom.functions.sql import identifier
from fundloom.functions.text import as_code, as_date, as_number
from fundloom.functions.vocabulary import normalize_expense_ratio, parse_expense_ratio
from fundloom.operators.rows import block_filter_pushdown, deduplicate_keep_last
from fundloom.sources.roles import CODE_KEYWORDS, ROLES, Role, bind_roles, conform

PERFORMANCE_ROLES = (
    *ROLES["performance"],
    Role("amfi_code", CODE_KEYWORDS),
    Role("as_of_date", ("date",)),
    Role("aum", ("aum", "assets under management")),
)

# A column is treated as a return column if its lower-cased header contains one of these keywords.
RETURN_KEYWORDS = ("return", "%")


def find_return_columns(columns: Iterable[str]) -> list[str]:
    """List the columns that contain returns, preserving their order."""
    return [
        name
        for name in columns
        if any(keyword in name.lower() for keyword in RETURN_KEYWORDS)
    ]


def conform_performance(raw: DataFrame) -> DataFrame:
    """`conform`, but a return such as `Year to Date Return` or `AUM Growth %` is never taken for another role."""
    expense_col = bind_roles(raw.columns, ROLES["performance"])["expense_ratio"]
    return conform(
        raw,
        PERFORMANCE_ROLES,
        reserved=set(find_return_columns(raw.columns)) - {expense_col},
    )


def performance_note(has_non_numeric: str) -> str:
    """Build the SQL expression for the note that reports whether all of a row's returns are numeric."""
    return f"if({has_non_numeric}, 'non-numeric return values present', 'ok')"


def parse_performance(raw: DataFrame) -> DataFrame:
    """Parse every raw row into typed columns. `expense_ratio_flag` marks a ratio that is numeric but out of range."""
    conformed = conform_performance(raw)
    return_cols = [identifier(name) for name in find_return_columns(conformed.columns)]
    parsed = conformed.selectExpr(
        "line_no",
        f"{as_code('amfi_code')} AS amfi_code",
        f"{parse_expense_ratio('expense_ratio')} AS stated",
        *(f"{as_number(name)} AS {name}" for name in return_cols),
        f"{as_date('as_of_date')} AS as_of_date",
        f"{as_number('aum')} AS aum",
    )
    ratio_expr = normalize_expense_ratio("stated")
    return parsed.selectExpr(
        "line_no",
        "amfi_code",
        f"{ratio_expr} AS expense_ratio",
        f"stated IS NOT NULL AND {ratio_expr} IS NULL AS expense_ratio_flag",
        f"{performance_note(' OR '.join(f'{name} IS NULL' for name in return_cols) or 'false')} AS performance_note",
        *return_cols,
        "as_of_date",
        "aum",
    )


def select_dated_metric(performance: DataFrame, metric_col: str) -> DataFrame:
    """Select `metric_col` from the rows where the fund code, date and metric are all non-null."""
    projected = performance.select("line_no", "amfi_code", "as_of_date", metric_col)
    return block_filter_pushdown(
        projected, "amfi_code", "as_of_date", metric_col
    ).where(
        f"amfi_code IS NOT NULL AND as_of_date IS NOT NULL AND {metric_col} IS NOT NULL"
    )


def aum_points(performance: DataFrame) -> DataFrame:
    """Return the last non-null AUM per fund and reporting date, so a later blank never overwrites a value."""
    return deduplicate_keep_last(
        select_dated_metric(performance, "aum"),
        ["amfi_code", "as_of_date"],
        ["line_no"],
    ).drop("line_no")
