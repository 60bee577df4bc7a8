"""Explainable transaction anomaly scores for compliance review."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs
from fundloom.operators.joins import join_skewed
from fundloom.operators.series import join_as_of
from fundloom.plans.cleaning.prices import FUND_KEY
from fundloom.session import materialize

# The relative difference between two prices, or two amounts, that is scored as one standard deviation.
PRICE_TOLERANCE = 0.02

# A NAV older than this is too stale to use as a reference price.
MAX_NAV_AGE_DAYS = 7

# Transactions with an anomaly score at or above this are flagged for review.
REVIEW_THRESHOLD = 5.0

# The prior standard deviation of log amounts and its pseudo-count, which regularize small peer groups.
_PRIOR_SPREAD, _PRIOR_PEERS = 1.0, 3


def score_anomalies(transactions: DataFrame, observations: DataFrame) -> DataFrame:
    """Score each transaction with four standardized signals, a combined `anomaly_score` and the `main_reason`.

    - `investor_amount`, `fund_amount`: the amount versus the investor's or fund's other transactions of that type.
    - `price_off_nav`: the booked price versus the NAV as of the transaction date.
    - `booking_mismatch`: the amount versus units times price.

    A signal is null when it has no baseline. The score is the Euclidean norm of the signals.
    """
    txns = materialize(
        transactions.drop("state", "kyc_status").selectExpr("*", "ln(amount) AS size")
    )
    enriched = join_as_of(txns, observations, FUND_KEY, "transaction_date", "nav")
    for key, stats_col in (("amfi_code", "fund"), ("investor_id", "investor")):
        group_stats = txns.groupBy(key, "transaction_type").agg(
            *exprs(
                f"struct(count(*) AS n, avg(size) AS mean, var_pop(size) AS variance) AS {stats_col}"
            )
        )
        enriched = join_skewed(enriched, group_stats, [key, "transaction_type"], "left")
    signals = {
        "investor_amount": _leave_one_out_zscore_expr("investor"),
        "fund_amount": _leave_one_out_zscore_expr("fund"),
        "price_off_nav": f"if(transaction_date <= observed_on + {MAX_NAV_AGE_DAYS}, {_relative_deviation_expr('price', 'nav')}, NULL)",
        "booking_mismatch": _relative_deviation_expr("units * price", "amount"),
    }
    signal_structs = ", ".join(
        f"struct({name} AS strength, '{name}' AS reason)" for name in signals
    )
    base_columns = [
        "line_no",
        "amfi_code",
        "investor_id",
        "transaction_date",
        "transaction_type",
        "amount",
    ]
    return (
        enriched.selectExpr(
            *base_columns, *(f"{signal} AS {name}" for name, signal in signals.items())
        )
        .selectExpr(
            "*",
            f"sqrt({' + '.join(f'coalesce({name} * {name}, 0)' for name in signals)}) AS anomaly_score",
        )
        .selectExpr(
            "*",
            f"if(anomaly_score > 0, greatest({signal_structs}).reason, NULL) AS main_reason",
            f"anomaly_score >= {REVIEW_THRESHOLD} AS needs_review",
        )
    )


def _leave_one_out_zscore_expr(stats_col: str) -> str:
    """Build SQL for an absolute z-score, excluding the row from its group statistics so an outlier cannot mask itself."""
    n = f"{stats_col}.n"
    deviation = f"(size - {stats_col}.mean)"
    peer_sum_squares = f"greatest({n} * {stats_col}.variance - {deviation} * {deviation} * {n} / ({n} - 1), 0)"
    variance = f"({peer_sum_squares} + {_PRIOR_PEERS * _PRIOR_SPREAD**2}D) / ({n} - 2 + {_PRIOR_PEERS})"
    return f"if({n} > 1, abs({deviation}) * sqrt({n} / ({n} - 1) / ({variance})), NULL)"


def _relative_deviation_expr(value: str, expected: str) -> str:
    """Build SQL for the difference from a positive `expected` value, in multiples of `PRICE_TOLERANCE`.

    The difference is relative to the larger of the two magnitudes.
    """
    return f"nanvl(abs({value} - {expected}) / greatest(abs({value}), {expected}), 1D) / {PRICE_TOLERANCE}D"
