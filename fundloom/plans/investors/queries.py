"""Entry points for the investor analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundloom.plans.cleaning.prices import get_latest_prices
from fundloom.plans.inputs import FundData
from fundloom.plans.investors import (
    behaviour,
    estimates,
    flows,
    gains,
    holdings,
    statements,
)


def price_transactions_at_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the NAV as of its date, to identify those booked at a different price."""
    data = FundData(spark, data_dir)
    return holdings.join_nav_as_of(data.transactions, data.observations)


def investor_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investor's position in each fund and its market value at the latest NAV."""
    data = FundData(spark, data_dir)
    return holdings.compute_holding_values(data.trades, get_latest_prices(data.quotes))


def investor_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investor's monthly statement across all funds: opening value, cash flows, closing value and gain."""
    data = FundData(spark, data_dir)
    return statements.build_monthly_statements(data.trades, data.observations)


def fund_daily_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's daily units outstanding and their value."""
    data = FundData(spark, data_dir)
    return holdings.compute_daily_fund_positions(data.trades, data.observations)


def investor_xirr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annualized money-weighted return (XIRR) of each holding in a priced fund."""
    data = FundData(spark, data_dir)
    return holdings.compute_money_weighted_returns(
        data.trades, get_latest_prices(data.quotes)
    )


def fifo_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each redemption to the investor's oldest open lots and compute the realized gain."""
    return gains.compute_realized_gains(FundData(spark, data_dir).trades)


def monthly_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's monthly inflows, outflows and cumulative net flow."""
    return flows.compute_net_flows(FundData(spark, data_dir).transactions)


def flow_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flows and investor counts by fund category, investor state and year, with all subtotals."""
    data = FundData(spark, data_dir)
    return flows.build_flow_cube(data.transactions, data.funds)


def fund_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fund switches by pairing redemptions with the investor's next lump-sum purchase in another fund."""
    return flows.detect_fund_switches(FundData(spark, data_dir).transactions)


def sip_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each investor's SIP payments into streaks of consecutive months."""
    return behaviour.compute_payment_streaks(FundData(spark, data_dir).transactions)


def investor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase retention for monthly cohorts of new investors."""
    return behaviour.compute_cohort_retention(FundData(spark, data_dir).transactions)


def kyc_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate investor counts and amounts by current state and current KYC status."""
    return behaviour.compute_kyc_exposure(FundData(spark, data_dir).transactions)


def fund_investor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fund, return the five other funds with the highest buyer overlap."""
    return behaviour.compute_buyer_overlap(FundData(spark, data_dir).transactions)


def approx_active_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct investor counts per fund and year, with totals across funds and years."""
    return estimates.active_investors(FundData(spark, data_dir).transactions)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of transaction amounts per type and year."""
    return estimates.estimate_amount_quantiles(FundData(spark, data_dir).transactions)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: funds and investors that account for a disproportionate share of transactions."""
    return estimates.find_frequent_keys(FundData(spark, data_dir).transactions)
