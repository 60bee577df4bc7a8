"""Streaming jobs for daily NAV, feed prices and feed health metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.dates import month_index
from fundloom.functions.sql import exprs
from fundloom.plans.cleaning.prices import FUND_DATE_KEY, observations, quotes
from fundloom.plans.feed.payloads import (
    FETCH_ORDER,
    STATUSES,
    feed_observations,
    parse_payloads,
)
from fundloom.plans.warehouse.fund_days import DailyNavTable, FundDayTable
from fundloom.session import run_concurrently
from fundloom.sources.storage import join_path
from fundloom.sources.streams import STREAM_SCHEMAS
from fundloom.sources.tables import UpsertTable
from fundloom.streaming.job import MergeStreamJob


class DailyNavStream(MergeStreamJob):
    """Maintains the forward-filled daily NAV. Late rows and corrections also update the filled days after them."""

    source = "nav_history"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = DailyNavTable(
            spark, join_path(folder, "daily_nav"), "line_no bigint"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(
            observations(quotes(batch_df)).select(*FUND_DATE_KEY, "nav", "line_no"),
            batch_id,
            ["line_no"],
        )

    def result(self) -> DataFrame:
        return self.table.days().drop("line_no")


class FeedPriceStream(MergeStreamJob):
    """Keeps the latest fetched price per fund and day, regardless of arrival order. Bad fetches go to `rejected`."""

    source = "nav_payloads"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        price_ddl = "amfi_code string, date date, nav double, fetch_id bigint, fetched_at timestamp_ntz"
        self.prices = FundDayTable(
            spark, join_path(folder, "prices"), price_ddl, FETCH_ORDER
        )
        rejected_ddl = f"{STREAM_SCHEMAS[self.source]}, status string"
        self.rejected = UpsertTable(
            spark,
            join_path(folder, "rejected"),
            rejected_ddl,
            FETCH_ORDER,
            month_index("fetched_at"),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_payloads(batch_df)
        run_concurrently(
            self.spark,
            partial(self.prices.upsert, feed_observations(parsed_df), batch_id),
            partial(
                self.rejected.upsert,
                parsed_df.where("status != 'ok'").dropDuplicates(["fetch_id"]),
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return self.prices.read().drop("fetched_at")


class FeedHealthStream(MergeStreamJob):
    """Counts fetches by day and status, deduplicating fetches that are delivered more than once."""

    source = "nav_payloads"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        fetch_ddl = "fetch_id bigint, fetch_date date, status string"
        keys = ["fetch_date", "fetch_id"]
        self.fetches = UpsertTable(
            spark,
            join_path(folder, "fetches"),
            fetch_ddl,
            keys,
            "unix_date(fetch_date)",
        )
        count_ddl = "fetch_date date, " + ", ".join(
            f"n_{name} bigint" for name in ("fetches", *STATUSES)
        )
        self.days = UpsertTable(
            spark,
            join_path(folder, "daily_counts"),
            count_ddl,
            ["fetch_date"],
            "year(fetch_date)",
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.selectExpr("*", "CAST(fetched_at AS DATE) AS fetch_date")
        self.fetches.upsert(
            parse_payloads(dated_df)
            .select("fetch_id", "fetch_date", "status")
            .distinct(),
            batch_id,
        )
        affected_df = self.fetches.read(self.fetches.partitions_of(dated_df))
        count_exprs = exprs(
            "count(*) AS n_fetches",
            *(f"count_if(status = '{status}') AS n_{status}" for status in STATUSES),
        )
        self.days.upsert(affected_df.groupBy("fetch_date").agg(*count_exprs), batch_id)

    def result(self) -> DataFrame:
        return self.days.read()
