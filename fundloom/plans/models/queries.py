"""Entry points for the model queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.plans.inputs import FundData
from fundloom.plans.models.anomalies import score_anomalies
from fundloom.plans.models.forecasts import (
    forecast_return_intervals,
    compute_sip_forecasts,
)
from fundloom.plans.models.lapses import predict_lapses
from fundloom.plans.models.risk_grades import predict_risk_grades
from fundloom.plans.models.segments import segment_investors

# The default training cutoff for the SIP models (a month end).
DEFAULT_CUTOFF = date(2025, 9, 30)


def sip_lapse_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the lapse probability and actual outcome of each SIP plan active at the cutoff."""
    return predict_lapses(FundData(spark, data_dir).transactions, cutoff)


def forecast_sip_inflows(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each fund's forecast and actual SIP inflows for the three months after the cutoff."""
    return compute_sip_forecasts(FundData(spark, data_dir).transactions, cutoff)


def investor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster investors into five segments by transaction frequency, total amount and type mix."""
    return segment_investors(FundData(spark, data_dir).transactions)


def risk_grade_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict risk grades from price volatility, to impute missing grades and cross-check stated ones."""
    data = FundData(spark, data_dir)
    return predict_risk_grades(data.observations, data.funds)


def forecast_return_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 90% prediction interval for each fund's next monthly return at every month end, with the actual."""
    return forecast_return_intervals(FundData(spark, data_dir).observations)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction is relative to its investor, its fund and the NAV as of its date."""
    data = FundData(spark, data_dir)
    return score_anomalies(data.transactions, data.observations)
