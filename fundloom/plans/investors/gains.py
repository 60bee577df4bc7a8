"""FIFO realized gains, computed from cumulative sums instead of a loop over lots.

Each purchase and each redemption in a holding maps to a range of cumulative units. The cost basis of a
redemption is the sum of the costs of the segments where its range overlaps a purchase range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs
from fundloom.functions.sums import round_half_up
from fundloom.operators.running import (
    MAX_GROUP_ROWS,
    RunningAggregate,
    Scan,
    scan_groups,
)
from fundloom.plans.investors.holdings import HOLDING_KEY
from fundloom.session import materialize_as_parquet

_UNITS_OVERFLOW_ERROR = "raise_error('A holding has more units than an exact decimal can hold, which is 1e32.')"


def compute_realized_gains(
    trades: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return one row per redemption with the units matched to earlier purchases, their cost basis and the gain.

    Purchases are ordered before redemptions on the same day. Oversold units stay unmatched and are never
    matched to later purchases. Units are exact to six decimal places; the job fails on decimal overflow.
    """
    fifo_input = trades.selectExpr(
        *HOLDING_KEY,
        "transaction_date",
        "direction < 0 AS is_sale",
        "line_no",
        "amount",
        "units",
    )
    return scan_groups(
        materialize_as_parquet(fifo_input),
        HOLDING_KEY,
        _match_fifo_lots,
        max_group_rows,
    )


def _match_fifo_lots(trades: DataFrame, scan: Scan) -> DataFrame:
    unit_ranges = _with_cumulative_unit_ranges(trades, scan)
    # Each range start opens a segment, which runs to the end of the current purchase or sale, whichever is first.
    segments = scan(
        unit_ranges,
        ["start", "is_sale", "end", "line_no"],
        lot=RunningAggregate(
            "last",
            "if(is_sale, NULL, struct(end, try_divide(amount, round(units, 6)) AS unit_cost))",
        ),
        sale=RunningAggregate("last", "if(is_sale, struct(end, line_no), NULL)"),
    )
    segment_cost = (
        "double(greatest(least(lot.end, sale.end) - start, 0)) * lot.unit_cost"
    )
    sale_columns = {
        "transaction_date": "transaction_date",
        "amount": "amount",
        "matched": "double(end - start)",
        "unmatched": "unmatched",
    }
    sales = (
        segments.where("sale IS NOT NULL")
        .groupBy(*exprs(*HOLDING_KEY, "sale.line_no AS line_no"))
        .agg(
            *exprs(
                f"coalesce(sum({segment_cost}), 0D) AS cost",
                *(
                    f"max(if(is_sale, {expr}, NULL)) AS {name}"
                    for name, expr in sale_columns.items()
                ),
            )
        )
    )
    return sales.selectExpr(
        "line_no",
        *HOLDING_KEY,
        "transaction_date",
        "matched AS matched_units",
        "unmatched AS unmatched_units",
        "cost",
        "if(matched > 0, amount * (matched / (matched + unmatched)), 0D) AS proceeds",
    ).selectExpr("*", f"{round_half_up('proceeds - cost', 4)} AS gain")


def _with_cumulative_unit_ranges(trades: DataFrame, scan: Scan) -> DataFrame:
    """Add the `start` and `end` of each trade's cumulative unit range, and each sale's `unmatched` units."""
    order_by = ["transaction_date", "is_sale", "line_no"]
    running_totals = scan(
        trades.selectExpr(
            "*",
            f"coalesce(try_cast(units AS DECIMAL(38, 6)), {_UNITS_OVERFLOW_ERROR}) AS size",
        ),
        order_by,
        bought=RunningAggregate("sum", "if(is_sale, 0, size)"),
        sold=RunningAggregate("sum", "if(is_sale, size, 0)"),
    )
    # Cumulative unmatched units equal the running maximum of units sold in excess of units bought.
    excess = f"coalesce(sold - bought, {_UNITS_OVERFLOW_ERROR})"
    shortfalls = scan(
        running_totals,
        order_by,
        worst=RunningAggregate("max", excess, include_current=False),
    ).selectExpr(
        "*",
        "greatest(worst, 0) AS short_before",
        f"greatest(worst, {excess}, 0) AS short_after",
    )
    return shortfalls.selectExpr(
        *trades.columns,
        "if(is_sale, sold - size - short_before, bought - size) AS start",
        "if(is_sale, sold - short_after, bought) AS end",
        "double(short_after - short_before) AS unmatched",
    )
