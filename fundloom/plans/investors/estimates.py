"""Single-pass approximate aggregates over all transactions. Bounded-size sketches are shuffled instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from fundloom.functions.sketches import distinct_sketch
from fundloom.functions.sql import exprs
from fundloom.plans.cleaning.transactions import filter_attributed_transactions

_YEAR = "year(transaction_date) AS year"

# The relative rank error of approx_percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

# Frequent-items sketches are first merged within this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def active_investors(transactions: DataFrame) -> DataFrame:
    """Estimate distinct investors per fund and year, per fund, per year and overall; null keys mark totals."""
    by_fund_year = filter_attributed_transactions(transactions).groupBy(
        *exprs("amfi_code", _YEAR)
    )
    sketches = by_fund_year.agg(
        *exprs("count(*) AS n", f"{distinct_sketch('investor_id')} AS investors")
    )
    return sketches.cube("amfi_code", "year").agg(
        *exprs(
            "sum(n) AS n_transactions",
            "hll_sketch_estimate(hll_union_agg(investors)) AS approx_investors",
        )
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per transaction type and year, without interpolation."""
    percentiles = f"approx_percentile(amount, array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY}) AS found"
    return (
        transactions.groupBy(*exprs("transaction_type", _YEAR))
        .agg(*exprs("count(*) AS n_transactions", percentiles))
        .selectExpr(
            "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
        )
    )


def find_frequent_keys(
    transactions: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find the funds and investors that account for at least `min_share` of all transactions.

    The count error is at most `max_error` times the number of transactions. There are no false negatives, and
    any false positive has a share of at least `min_share - 2 * max_error`.
    """
    # A frequent-items sketch that tracks n keys has an error below 3.5 / n of its input row count.
    max_items_tracked = math.ceil(3.5 / max_error)
    threshold = min_share - max_error
    keys = transactions.selectExpr(
        f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
        "stack(2, 'fund', amfi_code, 'investor', investor_id) AS (key_kind, key_value)",
    )
    return (
        keys.groupBy("key_kind", "merge_group")
        .agg(
            *exprs(
                "count(*) AS n",
                f"approx_top_k_accumulate(key_value, {max_items_tracked}) AS sketch",
            )
        )
        .groupBy("key_kind")
        .agg(
            *exprs(
                "sum(n) AS n",
                f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
            )
        )
        .selectExpr(
            "key_kind",
            "n",
            f"inline(approx_top_k_estimate(sketch, {max_items_tracked})) AS (key_value, approx_count)",
        )
        .where(f"key_value IS NOT NULL AND approx_count >= {threshold}D * n")
        .drop("n")
    )
