"""Entry points for the cleaning jobs. Jobs that write output use a new work folder if `processed` is not given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundloom.plans.cleaning.outputs import write_cleaned
from fundloom.plans.cleaning.prices import (
    filled,
    get_latest_prices,
    sort_prices,
    union_observations,
)
from fundloom.plans.cleaning.quarantine import write_quarantine
from fundloom.plans.cleaning.transactions import sort_transactions
from fundloom.plans.inputs import FundData
from fundloom.session import materialize, new_work_folder
from fundloom.sources.raw_folder import Overrides


def clean_nav_history(
    spark: SparkSession,
    data_dir: str,
    processed: str | None = None,
    overrides: Overrides = None,
) -> DataFrame:
    """Forward-fill to one valid NAV per fund and calendar day, and write the result as CSV sorted by code and date."""
    cleaned = filled(
        materialize(sort_prices(FundData(spark, data_dir, overrides).observations))
    )
    write_cleaned(
        cleaned,
        processed or new_work_folder(spark, "processed"),
        "nav_history",
        cleaned.count(),
    )
    return cleaned


def clean_transactions(
    spark: SparkSession,
    data_dir: str,
    processed: str | None = None,
    overrides: Overrides = None,
) -> DataFrame:
    """Standardize the types and KYC statuses of valid transactions, and write them as CSV sorted by code and date."""
    cleaned = materialize(FundData(spark, data_dir, overrides).transactions)
    processed = processed or new_work_folder(spark, "processed")
    write_cleaned(
        sort_transactions(cleaned), processed, "investor_transactions", cleaned.count()
    )
    return cleaned


def clean_performance(
    spark: SparkSession,
    data_dir: str,
    processed: str | None = None,
    overrides: Overrides = None,
) -> DataFrame:
    """Parse returns, normalize the expense ratio and add quality flags for every performance row, and write as CSV."""
    cleaned = FundData(spark, data_dir, overrides).performance
    write_cleaned(
        cleaned,
        processed or new_work_folder(spark, "processed"),
        "scheme_performance",
        cleaned.count(),
    )
    return cleaned.drop("as_of_date", "aum")


def quarantine_rejected_rows(
    spark: SparkSession,
    data_dir: str,
    processed: str | None = None,
    overrides: Overrides = None,
) -> DataFrame:
    """Quarantine rejected price and transaction rows with their raw values, and return them with the rejection reason."""
    data = FundData(spark, data_dir, overrides)
    quarantine = write_quarantine(
        data.dataset("nav_history"),
        data.dataset("investor_transactions"),
        processed or new_work_folder(spark, "processed"),
    )
    return quarantine.drop("raw_values")


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last valid price row per fund and date, with its line number and without forward-filling."""
    return FundData(spark, data_dir).observations


def latest_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's latest price in the history, with its date."""
    return get_latest_prices(FundData(spark, data_dir).quotes)


def union_nav_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the observed prices from the history and the feed, labelling each row with its origin."""
    data = FundData(spark, data_dir)
    return union_observations(
        {"history": data.observations, "feed": data.feed_observations}
    )
