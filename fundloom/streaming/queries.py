"""Entry points that run a streaming job over all available data and return its output.

Pass the `folder` of a previous run to resume from its checkpoint; otherwise the job starts in a new work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundloom.session import new_work_folder
from fundloom.sources.raw_folder import RawFolder
from fundloom.sources.streams import read_stream
from fundloom.streaming.job import StreamJob
from fundloom.streaming.prices import DailyNavStream, FeedHealthStream, FeedPriceStream
from fundloom.streaming.transactions import RedemptionAlertStream, TransactionStream


def stream_daily_nav(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the forward-filled daily NAV from new prices, late rows and corrections."""
    return _run_available_now(DailyNavStream, spark, data_dir, folder)


def stream_nav_feed_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert prices from feed payloads, with newer fetches overriding older ones."""
    return _run_available_now(FeedPriceStream, spark, data_dir, folder)


def stream_feed_health(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally count successful and failed feed fetches per day."""
    return _run_available_now(FeedHealthStream, spark, data_dir, folder)


def stream_load_transactions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Clean incoming transactions and append them to the fact table exactly once."""
    return _run_available_now(TransactionStream, spark, data_dir, folder)


def stream_redemption_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flag days on which a fund's redemptions exceed its total for the previous 30 days."""
    return _run_available_now(RedemptionAlertStream, spark, data_dir, folder)


def _run_available_now(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    stream_df = read_stream(RawFolder(spark, data_dir), job_cls.source)
    return job_cls(spark, folder or new_work_folder(spark, "stream")).catch_up(
        stream_df
    )
