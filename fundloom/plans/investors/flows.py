"""Fund inflows, outflows and switches between funds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs
from fundloom.functions.sums import exact_sum, sum_where
from fundloom.functions.vocabulary import IS_LUMPSUM, IS_PURCHASE, IS_REDEMPTION, IS_SIP
from fundloom.operators.joins import join_skewed
from fundloom.operators.partitions import repartition_by_input_size
from fundloom.operators.series import CUMULATIVE_FRAME
from fundloom.plans.cleaning.transactions import filter_attributed_transactions

# Target input size per task for the per-investor rollup, in bytes of stored transactions.
ROLL_UP_BYTES_PER_TASK = 16 << 20


def compute_net_flows(transactions: DataFrame) -> DataFrame:
    """Compute monthly inflows, outflows, investor count, net flow and cumulative net flow for each fund."""
    monthly_flows = (
        transactions.where("amfi_code IS NOT NULL AND transaction_type != 'UNKNOWN'")
        .groupBy(
            *exprs(
                "amfi_code",
                "year(transaction_date) AS year",
                "month(transaction_date) AS month",
            )
        )
        .agg(
            *exprs(
                f"{sum_where(IS_SIP)} AS sip_amount",
                f"{sum_where(IS_LUMPSUM)} AS lumpsum_amount",
                f"{sum_where(IS_REDEMPTION)} AS redemption_amount",
                f"{exact_sum(f'if({IS_REDEMPTION}, -amount, amount)')} AS net",
                "count(DISTINCT investor_id) AS n_investors",
            )
        )
    )
    cumulative_window = (
        f"OVER (PARTITION BY amfi_code ORDER BY year, month {CUMULATIVE_FRAME})"
    )
    return monthly_flows.selectExpr(
        "* EXCEPT (net, n_investors)",
        "round(net, 2) AS net_flow",
        f"round({exact_sum('net', cumulative_window)}, 2) AS cumulative_net_flow",
        "n_investors",
    )


def build_flow_cube(transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """Build a cube of flows and exact distinct investor counts over category, state and year.

    `rolled_up` is a grouping ID bitmask: 4 if category is rolled up, 2 for state and 1 for year. Transactions are
    pre-aggregated per investor, with and without state. That leaves a few rows per investor and state, which one
    task rolls up over category and year. This avoids shuffling eight copies of each row, as a plain cube would.
    Each investor is counted only on their first row in a group, so the rollup needs no per-investor buffer.
    """
    measures = ("n_transactions", "purchase_amount", "redemption_amount")
    sum_exprs = exprs(*(f"sum({name}) AS {name}" for name in measures))
    with_category = join_skewed(
        transactions, funds.select("amfi_code", "category"), ["amfi_code"], "left"
    )
    pre_aggregated = (
        with_category.selectExpr("*", "explode(array(0, 2)) AS no_state")
        .groupBy(
            *exprs(
                "investor_id",
                "no_state",
                "if(no_state = 0, state, NULL) AS state",
                "category",
                "year(transaction_date) AS year",
            )
        )
        .agg(
            *exprs(
                "count(*) AS n_transactions",
                f"{sum_where(IS_PURCHASE)} AS purchase_amount",
                f"{sum_where(IS_REDEMPTION)} AS redemption_amount",
            )
        )
    )
    investor_partition = "PARTITION BY investor_id, no_state, state"
    group_row_number = "CASE no_category + no_year WHEN 0 THEN 1 WHEN 1 THEN in_category WHEN 4 THEN in_year ELSE overall END"
    per_investor = (
        repartition_by_input_size(
            pre_aggregated, ["investor_id", "state"], ROLL_UP_BYTES_PER_TASK
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({investor_partition} ORDER BY category, year) AS overall",
            f"row_number() OVER ({investor_partition}, category ORDER BY year) AS in_category",
            f"row_number() OVER ({investor_partition}, year ORDER BY category) AS in_year",
        )
        .selectExpr("*", "explode(array(0, 4)) AS no_category")
        .selectExpr("*", "explode(array(0, 1)) AS no_year")
        .selectExpr(
            f"if({group_row_number} = 1, investor_id, NULL) AS investor_id",
            "no_category + no_state + no_year AS rolled_up",
            "if(no_category = 0, category, NULL) AS category",
            "state",
            "if(no_year = 0, year, NULL) AS year",
            *measures,
        )
    )
    # Add a zero row so the grand total is present even when the input is empty.
    zero_total = transactions.sparkSession.range(1).selectExpr(
        "7 AS rolled_up", *(f"0 AS {name}" for name in measures)
    )
    return (
        per_investor.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("rolled_up", "category", "state", "year")
        .agg(*sum_exprs, *exprs("count(investor_id) AS n_investors"))
    )


def detect_fund_switches(transactions: DataFrame, max_days: int = 7) -> DataFrame:
    """Detect fund switches: redemptions followed within `max_days` by a lump-sum purchase of another fund.

    Each redemption is matched to the first such purchase. Only the first two funds an investor buys by lump sum
    on a given day can match, which limits join fan-out even for the most active investors.
    """
    daily_trades = (
        filter_attributed_transactions(transactions)
        .where(f"{IS_LUMPSUM} OR {IS_REDEMPTION}")
        .groupBy(
            *exprs("investor_id", "unix_date(transaction_date) AS day", "amfi_code")
        )
        .agg(
            *exprs(
                f"min(if({IS_LUMPSUM}, line_no, NULL)) AS first_purchase",
                f"count_if({IS_REDEMPTION}) AS n_sales",
                f"{sum_where(IS_REDEMPTION)} AS sold",
            )
        )
    )
    bucket_days = max_days + 1
    candidate_purchases = (
        daily_trades.where("first_purchase IS NOT NULL")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY investor_id, day ORDER BY first_purchase) AS place",
        )
        .where("place <= 2")
        .selectExpr(
            "investor_id",
            f"floor(day / {bucket_days}) AS period",
            "day AS to_day",
            "place",
            "amfi_code AS to_code",
        )
    )
    redemptions = daily_trades.where("n_sales > 0").selectExpr(
        "*",
        f"explode(sequence(floor(day / {bucket_days}), floor((day + {max_days}) / {bucket_days}))) AS period",
    )
    return (
        redemptions.join(candidate_purchases, ["investor_id", "period"])
        .where(f"to_day BETWEEN day AND day + {max_days} AND to_code != amfi_code")
        .groupBy(*exprs("investor_id", "day", "amfi_code AS from_code"))
        .agg(
            *exprs(
                "min_by(to_code, struct(to_day, place)) AS to_code",
                "max(n_sales) AS n_sales",
                "max(sold) AS sold",
            )
        )
        .groupBy("from_code", "to_code")
        .agg(
            *exprs(
                "sum(n_sales) AS n_switches",
                "count(DISTINCT investor_id) AS n_investors",
                "sum(sold) AS redeemed_amount",
            )
        )
    )
