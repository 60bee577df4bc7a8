"""Entry points for the feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundloom.plans.feed.ingest import ingest_feed, explode_payload_fields
from fundloom.plans.feed.payloads import (
    compare_with_history,
    summarize_fetches,
    compute_latest_nav_changes,
    parse_payloads,
)
from fundloom.plans.inputs import FundData
from fundloom.session import new_work_folder


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw feed payload and report its status: `ok` or the failure reason."""
    return summarize_fetches(parse_payloads(FundData(spark, data_dir).payloads()))


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid payloads into a long-format table that keeps every field of every element."""
    return explode_payload_fields(FundData(spark, data_dir).payloads())


def latest_feed_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's latest NAV in the feed and its change from the previous NAV."""
    return compute_latest_nav_changes(FundData(spark, data_dir).feed_observations)


def reconcile_feed_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed against the NAV history for each fund."""
    data = FundData(spark, data_dir)
    return compare_with_history(data.feed_observations, data.observations)


def ingest_nav_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive and export each listed scheme's latest payload to `output` or a new work folder; return a report."""
    data = FundData(spark, data_dir)
    return ingest_feed(
        data.schemes(), data.payloads(), output or new_work_folder(spark, "feed")
    )
