"""Investor positions, valuations and returns. A *holding* is all trades of one investor in one fund."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.arrow import make_arrow_udf
from fundloom.functions.solvers import internal_rates
from fundloom.functions.sql import exprs
from fundloom.functions.sums import exact_sum, sum_where
from fundloom.operators.joins import join_skewed
from fundloom.operators.series import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    window_by_date,
    forward_fill_daily,
    join_as_of,
)
from fundloom.plans.cleaning.prices import FUND_KEY, FUND_DATE_KEY

HOLDING_KEY = ["investor_id", "amfi_code"]
_NET_UNITS = exact_sum("direction * units")


def join_nav_as_of(transactions: DataFrame, observations: DataFrame) -> DataFrame:
    """As-of join each transaction to the latest NAV, however stale, and compute its price deviation from that NAV."""
    txns = transactions.select(
        "line_no", "amfi_code", "transaction_date", "amount", "price"
    )
    return join_as_of(
        txns, observations, FUND_KEY, "transaction_date", "nav"
    ).selectExpr(
        "line_no",
        "amfi_code",
        "transaction_date",
        "observed_on AS nav_date",
        "nav",
        "amount / nav AS implied_units",
        "price / nav - 1 AS price_gap",
    )


def compute_holding_values(trades: DataFrame, latest_prices: DataFrame) -> DataFrame:
    """Return each holding's invested and redeemed amounts, units (negative if oversold) and value at the latest NAV."""
    holdings = trades.groupBy(*HOLDING_KEY).agg(
        *exprs(
            f"{sum_where('direction > 0')} AS invested",
            f"{sum_where('direction < 0')} AS redeemed",
            f"round({_NET_UNITS}, 4) AS units_held",
        )
    )
    return join_skewed(holdings, latest_prices, FUND_KEY, "left").selectExpr(
        *holdings.columns, "nav", "units_held * nav AS market_value"
    )


def compute_daily_fund_positions(
    trades: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each fund's units outstanding and their value for every day of its price history."""
    daily_net_units = trades.groupBy(
        *exprs("amfi_code", "transaction_date AS date")
    ).agg(*exprs(f"{_NET_UNITS} AS net_units"))
    changes = observations.select(*FUND_DATE_KEY, "nav").join(
        daily_net_units, FUND_DATE_KEY, "full"
    )
    positions = changes.selectExpr(
        *FUND_DATE_KEY,
        f"max(if(nav IS NULL, NULL, date)) {window_by_date(FUND_KEY, UNBOUNDED_FRAME)} AS last_priced",
        f"last(nav, true) {window_by_date(FUND_KEY, CUMULATIVE_FRAME)} AS nav",
        f"round({exact_sum('net_units', window_by_date(FUND_KEY, CUMULATIVE_FRAME))}, 4) AS units_outstanding",
    )
    priced_positions = positions.where(
        "nav IS NOT NULL AND date <= last_priced"
    ).selectExpr("* EXCEPT (last_priced)", "units_outstanding * nav AS book_value")
    return forward_fill_daily(
        priced_positions, FUND_KEY, ["nav", "units_outstanding", "book_value"]
    ).drop("observed_on")


def compute_money_weighted_returns(
    trades: DataFrame, latest_prices: DataFrame
) -> DataFrame:
    """Compute the annualized `xirr` of each priced holding from its cash flows and terminal value.

    Cash flows are netted per day first, so the array passed to the solver is bounded by the number of days.
    """
    daily_flows = trades.groupBy(*HOLDING_KEY, "transaction_date").agg(
        *exprs(
            "count(*) AS n_trades",
            "sum(-direction * amount) AS amount",
            f"{_NET_UNITS} AS net_units",
        )
    )
    holdings = daily_flows.groupBy(*HOLDING_KEY).agg(
        *exprs(
            "sum(n_trades) AS n_trades",
            "max(transaction_date) AS last_trade",
            f"round({exact_sum('net_units')}, 4) AS units_held",
            "collect_list(struct(unix_date(transaction_date) AS day, amount)) AS flows",
        )
    )
    valued_holdings = join_skewed(holdings, latest_prices, FUND_KEY).selectExpr(
        *HOLDING_KEY,
        "n_trades",
        "greatest(last_trade, date) AS end_date",
        "greatest(units_held, 0) * nav AS end_value",
        "flows",
    )
    cash_flows = F.expr(
        "array_append(flows, struct(unix_date(end_date) AS day, end_value AS amount))"
    )
    return valued_holdings.withColumn(
        "xirr", make_arrow_udf(internal_rates, "double")(cash_flows)
    ).drop("flows")
