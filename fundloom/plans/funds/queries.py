"""Entry points for the fund analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundloom.plans.funds import peers, returns
from fundloom.plans.funds.lineage import build_fund_families
from fundloom.plans.inputs import FundData


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's trailing returns over the six standard horizons from its NAV history."""
    return returns.compute_trailing_returns(FundData(spark, data_dir).observations)


def fund_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's annualized return, volatility, Sharpe ratio and historical value at risk."""
    return returns.compute_risk_metrics(FundData(spark, data_dir).observations)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's maximum drawdown with its peak, trough and recovery dates."""
    return returns.compute_max_drawdowns(FundData(spark, data_dir).observations)


def rolling_nav_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's 30-day moving average, return and volatility for every day."""
    return returns.compute_rolling_metrics(FundData(spark, data_dir).daily_nav)


def category_return_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank funds within their category each month by reported one-year return."""
    data = FundData(spark, data_dir)
    return peers.rank_within_category(data.performance, data.funds)


def house_aum_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund house's monthly AUM and market share."""
    data = FundData(spark, data_dir)
    return peers.compute_house_market_shares(data.performance, data.funds)


def fund_alpha_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's alpha and beta against its category's median return."""
    data = FundData(spark, data_dir)
    return peers.compute_alpha_beta(
        returns.compute_monthly_returns(data.quotes), data.funds
    )


def fund_style_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each fund's returns to a weighted mix of category benchmarks, to check it against its stated category."""
    data = FundData(spark, data_dir)
    return peers.fit_style_weights(
        returns.compute_monthly_returns(data.quotes), data.funds
    )


def lookalike_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of funds from the same fund house with highly correlated monthly returns."""
    data = FundData(spark, data_dir)
    return peers.find_correlated_funds(
        returns.compute_monthly_returns(data.quotes), data.funds
    )


def fund_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fund codes into families that represent the same scheme across renames and code changes."""
    return build_fund_families(FundData(spark, data_dir).master)
