"""Clean investor transactions.

A *valid transaction* has a date, a type and a positive amount. Rows have no natural key, so duplicates are kept.
A *trade* is a purchase or redemption with a fund code, an investor ID and a positive number of units.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.text import as_code, as_date, as_number, as_written, is_missing
from fundloom.functions.vocabulary import (
    IS_PURCHASE,
    standard_kyc_status,
    standard_transaction_type,
)
from fundloom.operators.rows import block_filter_pushdown
from fundloom.sources.roles import ROLES, Role, conform

TRANSACTION_ROLES = (*ROLES["transactions"], Role("units", ()), Role("price", ()))

# Reasons for rejecting a parsed row; the first matching rule is the one reported.
TRANSACTION_REJECT_RULES = {
    "no_date": "transaction_date IS NULL",
    "no_type": is_missing("transaction_type"),
    "no_number": "amount IS NULL",
    "not_positive": "amount <= 0",
}


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Standardize the column names and parse `transaction_date` and `amount` in every raw row."""
    parsed = conform(raw, TRANSACTION_ROLES).selectExpr(
        "* EXCEPT (transaction_date, amount)",
        f"{as_date('transaction_date')} AS transaction_date",
        f"{as_number('amount')} AS amount",
    )
    return block_filter_pushdown(parsed, "transaction_date", "amount")


def get_valid_transactions(
    raw: DataFrame, keys: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Return the valid rows, typed, standardized and identified by `keys`. Needs no shuffle, so it also runs on a stream."""
    valid_df = parse_transactions(raw).where(
        f"NOT ({' OR '.join(TRANSACTION_REJECT_RULES.values())})"
    )
    return valid_df.selectExpr(
        *keys,
        "transaction_date",
        "amount",
        f"{standard_transaction_type('transaction_type')} AS transaction_type",
        f"{standard_kyc_status('kyc_status')} AS kyc_status",
        f"{as_written('state')} AS state",
        f"{as_code('amfi_code')} AS amfi_code",
        f"{as_written('investor_id')} AS investor_id",
        f"{as_number('units')} AS units",
        f"{as_number('price')} AS price",
    )


def sort_transactions(transactions: DataFrame) -> DataFrame:
    """Sort valid transactions by code (nulls last), date and line number. The last key lets a hot fund span many tasks.

    A global sort reads its input twice, once for sampling, so materialize the input to avoid parsing it again.
    """
    return transactions.orderBy(
        F.asc_nulls_last("amfi_code"), "transaction_date", "line_no"
    )


def filter_attributed_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the valid transactions that have both a fund code and an investor ID."""
    return transactions.where("amfi_code IS NOT NULL AND investor_id IS NOT NULL")


def trades(transactions: DataFrame) -> DataFrame:
    """Return the transactions that buy or sell units, with `direction` 1 for a purchase and -1 for a redemption."""
    return (
        filter_attributed_transactions(
            block_filter_pushdown(
                transactions, "amfi_code", "transaction_type", "units"
            )
        )
        .where("transaction_type != 'UNKNOWN' AND units > 0")
        .selectExpr("*", f"if({IS_PURCHASE}, 1, -1) AS direction")
    )
