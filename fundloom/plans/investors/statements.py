"""Monthly statements across all of an investor's funds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundloom.functions.dates import month_index, month_start
from fundloom.functions.sql import exprs
from fundloom.functions.sums import exact_sum, sum_where
from fundloom.operators.joins import join_skewed
from fundloom.operators.partitions import repartition_by_keys
from fundloom.operators.rows import deduplicate_keep_last
from fundloom.operators.running import MAX_GROUP_ROWS, split_large_groups
from fundloom.operators.series import CUMULATIVE_FRAME
from fundloom.plans.investors.holdings import HOLDING_KEY
from fundloom.session import materialize_as_parquet

_INVESTOR_KEY = ["investor_id"]
# Counts both input trade rows and output statement rows.
_ROWS_PER_TASK = 500_000


def build_monthly_statements(
    trades: DataFrame, observations: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return each investor's monthly values, flows and gain, from their first trade to the dataset's last trade.

    Holdings are valued at the latest price as of month end, however stale. The gain is null if any holding has no
    price at the start or end of the month.

    An investor's trades are co-partitioned with one price array per holding, so a holding's monthly rows are
    never shuffled. Investors with over `max_group_rows` trades are aggregated in stages across many tasks instead.
    """
    month_expr = f"{month_index('transaction_date')} AS month"
    signed_trades = materialize_as_parquet(
        trades.selectExpr(
            *HOLDING_KEY, month_expr, "direction * units AS units", "amount"
        )
    )
    last_month, estimated_rows = signed_trades.selectExpr(
        "coalesce(max(month), 0)",
        "count(*) + approx_count_distinct(investor_id) * coalesce(max(month) - avg(month) + 1, 0)",
    ).first()
    prices = materialize_as_parquet(_collect_month_end_navs(observations, last_month))
    regular_df, skewed_df = split_large_groups(
        signed_trades, _INVESTOR_KEY, max_group_rows
    )
    entries = repartition_by_keys(
        _with_prices(regular_df, prices, last_month),
        _INVESTOR_KEY,
        estimated_rows / _ROWS_PER_TASK,
    )
    result = _aggregate_statements(entries, last_month)
    return (
        result
        if skewed_df is None
        else result.union(
            _aggregate_statements(
                _with_prices(skewed_df, prices, last_month), last_month
            )
        )
    )


def _collect_month_end_navs(observations: DataFrame, last_month: int) -> DataFrame:
    """Collect each fund's month-end NAVs into a `navs` array, from `last_month` back to its first priced month."""
    prices = observations.selectExpr(
        "amfi_code", f"{month_index('date')} AS month", "date", "nav"
    )
    prices = deduplicate_keep_last(
        prices.where(f"month <= {last_month}"), ["amfi_code", "month"], ["date"]
    )
    navs_expr = "sort_array(collect_list(struct(month, nav)), false).nav AS navs"
    return (
        _forward_fill_months(prices, ["amfi_code"], last_month)
        .groupBy("amfi_code")
        .agg(*exprs(navs_expr))
    )


def _with_prices(trades: DataFrame, prices: DataFrame, last_month: int) -> DataFrame:
    """Append one row per priced holding, in its first month, containing the `navs` from that month onwards."""
    holdings = trades.groupBy(*HOLDING_KEY).agg(*exprs("min(month) AS month"))
    holding_prices = join_skewed(
        holdings, prices.hint("merge"), ["amfi_code"]
    ).selectExpr(
        *HOLDING_KEY, "month", f"slice(navs, 1, {last_month} - month + 1) AS navs"
    )
    return trades.unionByName(holding_prices, allowMissingColumns=True)


def _aggregate_statements(entries: DataFrame, last_month: int) -> DataFrame:
    """Aggregate entries into statements, netting per holding and month first to bound window partition sizes."""
    monthly_flows = entries.groupBy(*HOLDING_KEY, "month").agg(
        *exprs(
            f"{exact_sum('units')} AS net_units",
            f"{sum_where('units > 0')} AS invested",
            f"{sum_where('units < 0')} AS redeemed",
            "first(navs, true) AS navs",
        )
    )
    cumulative_window = f"OVER (PARTITION BY {', '.join(HOLDING_KEY)} ORDER BY month {CUMULATIVE_FRAME})"
    balances = monthly_flows.selectExpr(
        "* EXCEPT (navs)",
        f"round({exact_sum('net_units', cumulative_window)}, 4) AS units",
        f"first(navs) {cumulative_window} AS navs",
    )
    priced_balances = _forward_fill_months(
        balances, HOLDING_KEY, last_month
    ).selectExpr("*", f"get(navs, {last_month} - month) AS nav")
    totals = priced_balances.groupBy("investor_id", "month").agg(
        *exprs(
            "count_if(units > 0) AS n_holdings",
            "count_if(units > 0 AND nav IS NULL) AS n_unpriced",
            f"{sum_where('month = since', 'invested')} AS invested",
            f"{sum_where('month = since', 'redeemed')} AS redeemed",
            f"{sum_where('units > 0', 'units * nav')} AS closing_value",
        )
    )
    investor_window = "OVER (PARTITION BY investor_id ORDER BY month)"
    return totals.selectExpr(
        "*",
        f"lag(closing_value, 1, 0D) {investor_window} AS opening_value",
        f"n_unpriced + lag(n_unpriced, 1, 0) {investor_window} = 0 AS is_priced",
    ).selectExpr(
        "investor_id",
        f"last_day({month_start('month')}) AS month_end",
        "n_holdings",
        "n_unpriced",
        "opening_value",
        "invested",
        "redeemed",
        "closing_value",
        "if(is_priced, closing_value + redeemed - opening_value - invested, NULL) AS gain",
    )


def _forward_fill_months(df: DataFrame, keys: list[str], last_month: int) -> DataFrame:
    """Forward-fill missing months per key through `last_month`; `since` is the month of the source row."""
    until_expr = f"lead(month, 1, {last_month + 1}) OVER (PARTITION BY {', '.join(keys)} ORDER BY month) - 1 AS until"
    month_ranges = df.selectExpr("*", until_expr).withColumnRenamed("month", "since")
    return month_ranges.selectExpr("*", "explode(sequence(since, until)) AS month")
