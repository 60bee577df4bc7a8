"""Upsert tables keyed by fund and date, partitioned so that a batch reads only the data it can affect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.sql import exprs
from fundloom.operators.series import forward_fill_incremental
from fundloom.plans.cleaning.prices import FUND_KEY, FUND_DATE_KEY
from fundloom.session import materialize
from fundloom.sources.tables import UpsertTable

# Number of hash buckets for funds. Increase it for larger data volumes, but only before a table's first write.
BUCKETS_SETTING = "spark.fundloom.fundBuckets"
_DEFAULT_BUCKETS = "8"

# No real price has this date. Each fund's sentinel row stores the end date of its series in `observed_on`.
_END_DATE_SENTINEL = "DATE '9999-12-31'"

DAYS_PER_TASK = 500_000
_MAX_BROADCAST_BYTES = 32 << 20
_SPAN_BYTES = 32


def fund_bucket_expr(spark: SparkSession) -> str:
    """Return the SQL expression for the hash bucket of a row's fund."""
    return f"pmod(xxhash64(amfi_code), {_get_bucket_count(spark)})"


def _get_bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKETS_SETTING, _DEFAULT_BUCKETS))


class FundDayTable(UpsertTable):
    """An upsert table partitioned by fund hash bucket and year."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, order: Sequence[str] = ()
    ):
        super().__init__(
            spark,
            path,
            schema,
            FUND_DATE_KEY,
            f"{fund_bucket_expr(spark)} * 10000 + year(date)",
            order,
        )

    def read_spans(self, spans: DataFrame) -> DataFrame:
        """Read each given fund's rows from `since` to `until`. The overall bounds are pushed down as literals."""
        fund_years = spans.selectExpr(
            *FUND_KEY, "explode(sequence(year(since), year(until))) AS year"
        )
        partitions = self.partitions_of(
            fund_years.selectExpr(*FUND_KEY, "make_date(year, 1, 1) AS date")
        )
        min_code, max_code, min_date, max_date, can_broadcast = spans.selectExpr(
            "min(amfi_code)",
            "max(amfi_code)",
            "string(min(since))",
            "string(max(until))",
            f"sum(octet_length(amfi_code) + {_SPAN_BYTES}) <= {_MAX_BROADCAST_BYTES}",
        ).first()
        spans = spans.hint("broadcast") if can_broadcast else spans
        date_bounds = (F.lit(day).cast("date") for day in (min_date, max_date))
        pushdown_filter = F.col("amfi_code").between(min_code, max_code) & F.col(
            "date"
        ).between(*date_bounds)

        def filter_to_spans(df: DataFrame) -> DataFrame:
            matched = (
                df.where(pushdown_filter)
                .join(spans, FUND_KEY)
                .where("date BETWEEN since AND until")
            )
            return matched.select(*df.columns)

        return self.read(partitions, filter_to_spans)


class DailyNavTable(FundDayTable):
    """A forward-filled daily NAV table with `observed_on` and the additional columns in `more_columns`."""

    def __init__(self, spark: SparkSession, path: str, more_columns: str):
        super().__init__(
            spark,
            path,
            f"amfi_code string, date date, nav double, observed_on date, {more_columns}",
        )

    def days(self) -> DataFrame:
        """Return all stored daily rows, excluding sentinel rows."""
        return self.read(only=lambda df: df.where(f"date < {_END_DATE_SENTINEL}"))

    def merge(
        self,
        updates: DataFrame,
        version: int,
        order: Sequence[str],
        *derived_exprs: str,
    ) -> None:
        """Upsert the days that `updates` add or change (see `forward_fill_incremental`), with `derived_exprs` columns.

        Days before a fund's earliest update cannot change, so an append-only batch needs one stored row per fund.
        Each task forward-fills and writes funds from a single bucket, so filled rows are not shuffled.
        """
        updates = materialize(updates)
        update_ranges = updates.groupBy(*FUND_KEY).agg(
            *exprs("min(date) AS first", "max(date) AS last")
        )
        sentinels = self.read_spans(
            update_ranges.selectExpr(
                *FUND_KEY,
                f"{_END_DATE_SENTINEL} AS since",
                f"{_END_DATE_SENTINEL} AS until",
            )
        )
        spans = materialize(
            update_ranges.join(sentinels, FUND_KEY, "left").selectExpr(
                *FUND_KEY,
                "least(first, observed_on) AS since",
                "greatest(last, observed_on) AS until",
            )
        )
        existing = self.read_spans(spans).select(*updates.columns, "observed_on")
        n_days = spans.selectExpr(
            "coalesce(sum(datediff(until, since) + 1), 0)"
        ).first()[0]
        n_buckets = _get_bucket_count(self.spark)
        n_tasks = n_buckets * (1 + n_days // (n_buckets * DAYS_PER_TASK))
        task_expr = f"int(pmod(xxhash64(amfi_code), {n_tasks})) AS task"
        changes = forward_fill_incremental(
            existing.selectExpr("*", task_expr),
            updates.selectExpr("*", task_expr),
            [*FUND_KEY, "task"],
            ["nav"],
            order,
            place=lambda df: df.repartitionById(n_tasks, "task"),
        ).selectExpr("*", *derived_exprs)
        new_sentinels = spans.selectExpr(
            *FUND_KEY, f"{_END_DATE_SENTINEL} AS date", "until AS observed_on"
        )
        self.upsert(
            changes.unionByName(new_sentinels, allowMissingColumns=True),
            version,
            clustered=True,
        )
