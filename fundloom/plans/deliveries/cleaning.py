"""Clean the datasets of all deliveries in one batch, using the same rules as for the large datasets."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from fundloom.functions.sql import literal
from fundloom.functions.text import as_code, as_number
from fundloom.functions.vocabulary import normalize_expense_ratio, parse_expense_ratio
from fundloom.operators.rows import block_filter_pushdown, deduplicate_keep_last
from fundloom.operators.series import forward_fill_daily
from fundloom.plans.cleaning.outputs import write_cleaned
from fundloom.plans.cleaning.performance import RETURN_KEYWORDS, performance_note
from fundloom.plans.cleaning.prices import quotes
from fundloom.plans.cleaning.transactions import get_valid_transactions
from fundloom.plans.deliveries.files import field, parse_files, header_position_expr
from fundloom.session import run_concurrently, materialize_as_parquet
from fundloom.sources.csv_files import write_csv
from fundloom.sources.roles import ROLES, STEMS_BY_KIND, role_position_expr
from fundloom.sources.storage import join_path


def clean_deliveries(files_df: DataFrame, kind: str, processed: str) -> DataFrame:
    """Clean every delivered file of the given `kind` and return the cleaned rows.

    Overwrites `processed/delivered_DATASET_cleaned.csv` with those rows, and `delivered_DATASET_skipped.csv` with
    a list of the files that are unreadable or lack a required column.
    """
    dataset = f"delivered_{STEMS_BY_KIND[kind][0]}"
    validated_df = materialize_as_parquet(validate_delivered_files(files_df, kind))
    skipped_df = validated_df.where("fault IS NOT NULL").select(
        "delivery_id", "file_id", "file_name", "fault"
    )
    cleaned_df = CLEANERS[kind](validated_df.where("fault IS NULL"))
    run_concurrently(
        files_df.sparkSession,
        partial(write_csv, skipped_df, join_path(processed, f"{dataset}_skipped.csv")),
        partial(write_cleaned, cleaned_df, processed, dataset),
    )
    return cleaned_df


def validate_delivered_files(files_df: DataFrame, kind: str) -> DataFrame:
    """Parse the files that have the exact canonical name for `kind` and check their required columns.

    Adds a `position` struct with each role's column position. Missing required columns are reported in `fault`.
    """
    parsed_df = parse_files(
        files_df.where(f"file_name = '{STEMS_BY_KIND[kind][0]}.csv'")
    )
    position_exprs = ", ".join(
        f"{role_position_expr('header', role)} AS {role.name}" for role in ROLES[kind]
    )
    missing_role_exprs = ", ".join(
        f"if(position.{role.name} IS NULL, '{role.name}', NULL)"
        for role in ROLES[kind]
        if role.required
    )
    return block_filter_pushdown(
        parsed_df.selectExpr("*", f"struct({position_exprs}) AS position"),
        "position",
        "fault",
    ).selectExpr(
        "* EXCEPT (fault)",
        f"coalesce(fault, 'no column for ' || nullif(concat_ws(', ', {missing_role_exprs}), '')) AS fault",
    )


def delivered_nav(checked: DataFrame) -> DataFrame:
    """Return one forward-filled NAV per delivery, fund and calendar day, keeping each day's last valid record."""
    series_keys = ["delivery_id", "amfi_code"]
    order_cols = ["file_id", "record_no"]
    observations_df = deduplicate_keep_last(
        quotes(_select_role_columns(checked, "history")),
        [*series_keys, "date"],
        order_cols,
    )
    return forward_fill_daily(
        observations_df.drop(*order_cols), series_keys, ["nav"]
    ).selectExpr(*series_keys, "date", "nav", "date != observed_on AS filled")


def delivered_transactions(checked: DataFrame) -> DataFrame:
    """Return the valid transactions of all deliveries, conformed to a common schema."""
    records_df = _select_role_columns(
        checked,
        "transactions",
        {name: header_position_expr(name) for name in ("units", "price")},
    )
    return get_valid_transactions(records_df, keys=("delivery_id", "record_no"))


def delivered_performance(checked: DataFrame) -> DataFrame:
    """Unpivot to one row per record and return column, since return horizons and column names vary by sender."""
    has_return_keyword = " OR ".join(
        f"contains(lower({field('place', 'header')}), {literal(keyword)})"
        for keyword in RETURN_KEYWORDS
    )
    return_positions_expr = f"filter(sequence(1, size(header)), place -> place != position.expense_ratio AND ({has_return_keyword}))"
    files_df = checked.selectExpr(
        "*",
        f"{return_positions_expr} AS return_places",
        f"{header_position_expr('amfi_code')} AS code_place",
    )
    returns_expr = f"""transform(return_places, place -> struct(
                      place AS column_no,
                      {field('place', 'header')} AS return_name,
                      {as_number(field('place'))} AS return_value))"""
    records_df = files_df.selectExpr(
        "*", "posexplode(records) AS (record_index, fields)"
    ).selectExpr(
        "delivery_id",
        "bigint(record_index + 1) AS record_no",
        f"{as_code(field('code_place'))} AS amfi_code",
        f"{parse_expense_ratio(field('position.expense_ratio'))} AS stated",
        f"{returns_expr} AS returns",
    )
    return records_df.selectExpr("*", "inline_outer(returns)").selectExpr(
        "delivery_id",
        "record_no",
        "coalesce(column_no, 0) AS column_no",
        "amfi_code",
        f"{normalize_expense_ratio('stated')} AS expense_ratio",
        f"{performance_note('exists(returns, one -> one.return_value IS NULL)')} AS performance_note",
        "return_name",
        "return_value",
    )


CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "history": delivered_nav,
    "transactions": delivered_transactions,
    "performance": delivered_performance,
}


def _select_role_columns(
    checked: DataFrame, kind: str, extra_positions: Mapping[str, str] | None = None
) -> DataFrame:
    """Explode files into records, with one string column per role and per entry in `extra_positions`."""
    positions = {
        **{role.name: f"position.{role.name}" for role in ROLES[kind]},
        **(extra_positions or {}),
    }
    position_exprs = (f"{position} AS {name}" for name, position in positions.items())
    value_exprs = (f"{field(name)} AS {name}" for name in positions)
    return (
        checked.selectExpr("delivery_id", "file_id", "records", *position_exprs)
        .selectExpr("*", "posexplode(records) AS (record_index, fields)")
        .selectExpr(
            "delivery_id",
            "file_id",
            "bigint(record_index + 1) AS record_no",
            *value_exprs,
        )
    )
