"""Streaming jobs for the transaction fact table and redemption spike alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fundloom.functions.sql import exprs
from fundloom.functions.sums import exact_sum
from fundloom.functions.vocabulary import IS_REDEMPTION
from fundloom.plans.cleaning.prices import FUND_KEY, FUND_DATE_KEY
from fundloom.plans.cleaning.transactions import get_valid_transactions
from fundloom.plans.warehouse import star
from fundloom.plans.warehouse.fund_days import FundDayTable
from fundloom.session import materialize
from fundloom.sources.storage import join_path
from fundloom.sources.streams import STREAM_SCHEMAS
from fundloom.sources.tables import create_empty_table
from fundloom.streaming.job import MergeStreamJob, StreamJob

# Lookback window in days, and the minimum number of redemptions it must contain for an alert to fire.
ALERT_DAYS = 30
MIN_PRIOR_REDEMPTIONS = 5


class TransactionStream(StreamJob):
    """Appends valid transactions exactly once, relying on the file sink's log of the files in each batch."""

    source = "investor_transactions"

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._facts(stream_df)
            .writeStream.format("parquet")
            .option("path", join_path(self.folder, "fact_transactions"))
        )

    def result(self) -> DataFrame:
        schema = self._facts(
            create_empty_table(self.spark, STREAM_SCHEMAS[self.source])
        ).schema
        return self.spark.read.schema(schema).parquet(
            join_path(self.folder, "fact_transactions")
        )

    @staticmethod
    def _facts(raw_df: DataFrame) -> DataFrame:
        return star.fact_transactions(get_valid_transactions(raw_df), "line_no")


class RedemptionAlertStream(MergeStreamJob):
    """Flags days on which a fund's redeemed amount exceeds its total for the previous `ALERT_DAYS` days.

    Each fund-day is stored with its totals and an `alert` flag, which late-arriving rows can set or clear.
    """

    source = "investor_transactions"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "amfi_code string, date date, n_redemptions bigint, amount double, prior_amount double, alert boolean"
        self.table = FundDayTable(spark, join_path(folder, "redemption_days"), schema)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            get_valid_transactions(batch_df)
            .where(f"{IS_REDEMPTION} AND amfi_code IS NOT NULL")
            .selectExpr(
                "amfi_code",
                "transaction_date AS date",
                "1L AS n_redemptions",
                "amount",
                "true AS arrived",
            )
        )
        # Extend the range both ways: a new row affects later days, and recomputing them needs their lookback windows.
        date_ranges_df = incoming_df.groupBy(*FUND_KEY).agg(
            *exprs(
                f"date_sub(min(date), {ALERT_DAYS}) AS since",
                f"date_add(max(date), {ALERT_DAYS}) AS until",
            )
        )
        stored_df = self.table.read_spans(date_ranges_df)
        daily_totals_df = (
            incoming_df.unionByName(
                stored_df.selectExpr(
                    *FUND_DATE_KEY, "n_redemptions", "amount", "false AS arrived"
                )
            )
            .groupBy(*FUND_DATE_KEY)
            .agg(
                *exprs(
                    "sum(n_redemptions) AS n_redemptions",
                    f"{exact_sum('amount')} AS amount",
                    "bool_or(arrived) AS arrived",
                )
            )
        )
        window_prefix = f"PARTITION BY amfi_code ORDER BY unix_date(date) RANGE BETWEEN {ALERT_DAYS} PRECEDING"
        lookback_window = f"OVER ({window_prefix} AND 1 PRECEDING)"
        rolling_df = daily_totals_df.selectExpr(
            "*",
            f"round({exact_sum('amount', lookback_window)}, 2) AS prior_amount",
            f"coalesce(sum(n_redemptions) {lookback_window}, 0) AS n_prior",
            f"bool_or(arrived) OVER ({window_prefix} AND CURRENT ROW) AS affected",
        )
        alert_expr = f"n_prior >= {MIN_PRIOR_REDEMPTIONS} AND round(amount, 2) > prior_amount AS alert"
        self.table.upsert(
            rolling_df.where("affected").selectExpr("*", alert_expr), batch_id
        )

    def result(self) -> DataFrame:
        alerts_df = self.table.read().where("alert")
        return alerts_df.selectExpr(
            *FUND_DATE_KEY,
            "n_redemptions",
            "round(amount, 2) AS redeemed_amount",
            "prior_amount",
        )
