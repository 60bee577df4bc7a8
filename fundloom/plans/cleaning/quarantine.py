"""Quarantine the raw rows that cleaning rejects, using the same validation rules as the cleaning jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs
from fundloom.operators.joins import join_skewed
from fundloom.plans.cleaning.prices import (
    FUND_DATE_KEY,
    PRICE_REJECTION_RULES,
    parse_prices,
)
from fundloom.plans.cleaning.transactions import (
    TRANSACTION_REJECT_RULES,
    parse_transactions,
)
from fundloom.sources.storage import join_path
from fundloom.sources.tables import replace_table


def get_rejected_prices(raw: DataFrame) -> DataFrame:
    """Return invalid price rows, plus valid ones `superseded` by a later quote for the same fund and date."""
    validated = parse_prices(_with_raw_values(raw)).selectExpr(
        "line_no",
        *FUND_DATE_KEY,
        "raw_values",
        f"{_first_reject_reason_expr(PRICE_REJECTION_RULES)} AS fault",
    )
    duplicate_keys = (
        validated.where("fault IS NULL")
        .groupBy(*FUND_DATE_KEY)
        .agg(*exprs("max(line_no) AS last_line", "count(*) AS n_quotes"))
        .where("n_quotes > 1")
    )
    return (
        join_skewed(validated, duplicate_keys, FUND_DATE_KEY, "left")
        .where("fault IS NOT NULL OR line_no < last_line")
        .selectExpr("line_no", "coalesce(fault, 'superseded') AS reason", "raw_values")
    )


def get_rejected_transactions(raw: DataFrame) -> DataFrame:
    """Return invalid transaction rows with their rejection reason."""
    parsed = parse_transactions(_with_raw_values(raw))
    return parsed.selectExpr(
        "line_no",
        f"{_first_reject_reason_expr(TRANSACTION_REJECT_RULES)} AS reason",
        "raw_values",
    ).where("reason IS NOT NULL")


def write_quarantine(
    raw_prices: DataFrame, raw_transactions: DataFrame, processed: str
) -> DataFrame:
    """Overwrite `processed/quarantine` with this run's rejected rows (raw values as JSON) and return the table."""
    prices, transactions = (
        rejected.selectExpr(
            f"'{dataset}' AS dataset",
            "line_no",
            "reason",
            "to_json(raw_values) AS raw_values",
        )
        for dataset, rejected in (
            ("nav_history", get_rejected_prices(raw_prices)),
            ("investor_transactions", get_rejected_transactions(raw_transactions)),
        )
    )
    return replace_table(
        prices.unionByName(transactions), join_path(processed, "quarantine")
    )


def _with_raw_values(raw: DataFrame) -> DataFrame:
    return raw.selectExpr("*", "struct(* EXCEPT (line_no)) AS raw_values")


def _first_reject_reason_expr(rules: Mapping[str, str]) -> str:
    return f"""CASE {" ".join(f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items())} END"""
