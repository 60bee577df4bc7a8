"""Transaction audits: label standardization and suspected duplicate bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs
from fundloom.functions.text import as_written
from fundloom.functions.vocabulary import standard_kyc_status, standard_transaction_type
from fundloom.plans.cleaning.transactions import (
    TRANSACTION_ROLES,
    filter_attributed_transactions,
)
from fundloom.sources.roles import conform


def summarize_label_mappings(raw_df: DataFrame) -> DataFrame:
    """Return each raw transaction type and KYC status with its standardized value and row count.

    Counts include invalid rows.
    """
    labels = conform(raw_df, TRANSACTION_ROLES).unpivot(
        [], ["transaction_type", "kyc_status"], "field", "text"
    )
    label_counts = labels.groupBy(
        *exprs("field", f"{as_written('text')} AS raw_value")
    ).count()
    standardized_expr = f"""CASE WHEN field = 'kyc_status' THEN {standard_kyc_status('raw_value')}
                        WHEN raw_value IS NOT NULL THEN {standard_transaction_type('raw_value')} END"""
    return label_counts.selectExpr(
        "field",
        "raw_value",
        f"{standardized_expr} AS standard_value",
        "count AS n_rows",
    )


def find_duplicate_bookings(transactions: DataFrame) -> DataFrame:
    """Return groups of transactions with the same investor, fund, date, type and amount.

    `excess_amount` is the amount that each group potentially double-counts.
    """
    grouped = filter_attributed_transactions(transactions).groupBy(
        "investor_id", "amfi_code", "transaction_date", "transaction_type", "amount"
    )
    return (
        grouped.agg(
            *exprs(
                "count(*) AS n_rows",
                "min(line_no) AS first_line",
                "max(line_no) AS last_line",
            )
        )
        .where("n_rows > 1")
        .selectExpr("*", "amount * (n_rows - 1) AS excess_amount")
    )
