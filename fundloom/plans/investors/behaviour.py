"""Investor behaviour over time. Transactions are aggregated by month before any window function is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundloom.functions.dates import month_index, month_start
from fundloom.functions.sql import exprs
from fundloom.functions.sums import sum_where
from fundloom.functions.vocabulary import IS_PURCHASE, IS_REDEMPTION, IS_SIP
from fundloom.operators.overlap import find_top_overlaps
from fundloom.plans.cleaning.transactions import filter_attributed_transactions
from fundloom.plans.investors.holdings import HOLDING_KEY

_MONTH = f"{month_index('transaction_date')} AS month"


def compute_payment_streaks(transactions: DataFrame) -> DataFrame:
    """Find streaks of consecutive months with a SIP payment per holding, and whether payments later `resumed`."""
    holding_partition = f"PARTITION BY {', '.join(HOLDING_KEY)}"
    by_month = (
        filter_attributed_transactions(transactions)
        .where(IS_SIP)
        .groupBy(*exprs(*HOLDING_KEY, _MONTH))
    )
    return (
        by_month.agg(*exprs("count(*) AS n_payments", "sum(amount) AS amount"))
        .selectExpr(
            "*",
            f"month - row_number() OVER ({holding_partition} ORDER BY month) AS streak",
            f"lead(month) OVER ({holding_partition} ORDER BY month) IS NOT NULL AS goes_on",
        )
        .groupBy(*HOLDING_KEY, "streak")
        .agg(
            *exprs(
                f"{month_start('min(month)')} AS first_month",
                f"{month_start('max(month)')} AS last_month",
                "int(count(*)) AS n_months",
                "sum(n_payments) AS n_payments",
                "sum(amount) AS total_amount",
                "bool_and(goes_on) AS resumed",
            )
        )
        .drop("streak")
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute the share of each first-purchase-month cohort that makes a purchase in each later month."""
    cohort_month = "min(month) OVER (PARTITION BY investor_id)"
    return (
        transactions.where(f"{IS_PURCHASE} AND investor_id IS NOT NULL")
        .groupBy(*exprs("investor_id", _MONTH))
        .agg(*exprs("sum(amount) AS amount"))
        .selectExpr(
            f"{cohort_month} AS cohort",
            f"month - {cohort_month} AS months_since",
            "amount",
        )
        .groupBy("cohort", "months_since")
        .agg(*exprs("count(*) AS active_investors", "sum(amount) AS purchase_amount"))
        .selectExpr(
            "*", "max(active_investors) OVER (PARTITION BY cohort) AS cohort_size"
        )
        .selectExpr(
            f"{month_start('cohort')} AS cohort_month",
            "months_since",
            "active_investors",
            "cohort_size",
            "active_investors / cohort_size AS retention",
            "purchase_amount",
        )
    )


def compute_kyc_exposure(transactions: DataFrame) -> DataFrame:
    """Aggregate investor counts and lifetime amounts by the state and KYC status of their latest transaction."""
    investors = (
        transactions.where("investor_id IS NOT NULL")
        .groupBy("investor_id")
        .agg(
            *exprs(
                "max_by(struct(state, kyc_status), struct(transaction_date, line_no)) AS latest",
                "min(kyc_status) != max(kyc_status) AS changed",
                f"{sum_where(IS_PURCHASE)} AS bought",
                f"{sum_where(IS_REDEMPTION)} AS sold",
            )
        )
    )
    return investors.groupBy("latest.state", "latest.kyc_status").agg(
        *exprs(
            "count(*) AS n_investors",
            "count_if(changed) AS n_changed",
            "sum(bought) AS purchase_amount",
            "sum(sold) AS redemption_amount",
        )
    )


def compute_buyer_overlap(transactions: DataFrame, limit: int = 5) -> DataFrame:
    """Return each fund's top `limit` other funds by exact count of shared buyers, breaking ties by lowest code."""
    buyers = (
        filter_attributed_transactions(transactions)
        .where(IS_PURCHASE)
        .selectExpr("amfi_code AS item", "investor_id AS member")
    )
    return find_top_overlaps(buyers, limit).toDF(
        "amfi_code", "overlap_rank", "other_code", "shared_investors", "jaccard"
    )
