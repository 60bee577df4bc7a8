"""Incremental merges: feed prices into the daily NAV table, and master rows into the SCD Type 2 fund dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators.joins import join_skewed
from fundloom.operators.running import (
    MAX_GROUP_ROWS,
    RunningAggregate,
    Scan,
    scan_groups,
)
from fundloom.plans.cleaning.master import FUND_ATTRIBUTES
from fundloom.plans.cleaning.prices import FUND_KEY, FUND_DATE_KEY
from fundloom.plans.warehouse.fund_days import DailyNavTable, fund_bucket_expr
from fundloom.plans.warehouse.star import source_column_expr
from fundloom.sources.tables import UpsertTable


class DailyPriceStore:
    """Daily NAV table maintained from the price history and the feed. Feed prices take precedence.

    Each row records the table version that wrote it, and the `outcome` of that write for its price.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = DailyNavTable(
            spark, path, "origin string, source string, outcome string, version bigint"
        )

    def merge_history(self, observations: DataFrame) -> None:
        """Upsert new and corrected observations from the price history."""
        self._merge(
            observations.selectExpr(
                *FUND_DATE_KEY,
                "nav",
                "'history' AS origin",
                source_column_expr(observations),
            )
        )

    def merge_feed(self, feed_observations: DataFrame) -> DataFrame:
        """Upsert feed prices and recompute the forward-filled days after them.

        Only changed rows are written. Returns the whole table with each row's `origin` (feed, history
        or filled) and the `outcome` of this merge for its price (inserted, updated or unchanged).
        """
        version = self._merge(
            feed_observations.selectExpr(
                *FUND_DATE_KEY, "nav", "'feed' AS origin", "'feed' AS source"
            )
        )
        return self.table.days().selectExpr(
            *FUND_DATE_KEY,
            "nav",
            "coalesce(origin, 'filled') AS origin",
            f"if(version = {version}, outcome, 'unchanged') AS outcome",
        )

    def observations(self) -> DataFrame:
        """Return the observed prices with their `source`, excluding forward-filled days."""
        return (
            self.table.days()
            .where("date = observed_on")
            .select(*FUND_DATE_KEY, "nav", "source")
        )

    def _merge(self, updates: DataFrame) -> int:
        version = self.table.next_version()
        outcome_expr = """CASE WHEN previous IS NULL THEN 'inserted'
                          WHEN previous.nav != nav THEN 'updated'
                          ELSE 'unchanged' END"""
        self.table.merge(
            updates,
            version,
            ["origin = 'feed'"],
            f"{outcome_expr} AS outcome",
            f"{version} AS version",
        )
        return version


class FundScd2Dimension:
    """A slowly changing (SCD Type 2) fund dimension with one row per version of a fund's attributes."""

    def __init__(self, spark: SparkSession, path: str):
        attributes_ddl = "".join(f"{name} string, " for name in FUND_ATTRIBUTES)
        schema = f"amfi_code string, version int, {attributes_ddl}from_line bigint, to_line bigint, is_current boolean"
        self.table = UpsertTable(
            spark, path, schema, ["amfi_code", "version"], fund_bucket_expr(spark)
        )

    def merge(
        self, master: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
    ) -> DataFrame:
        """Merge the next batch of master rows and return all versions.

        Rows that precede a fund's current version are ignored. Later replayed rows match its attributes,
        so they do not create a new version either. Each row's `line_no` must be stable across runs.
        """
        attributes_expr = f"struct({', '.join(FUND_ATTRIBUTES)}) AS attributes"
        batch = master.where("amfi_code IS NOT NULL").selectExpr(
            "amfi_code", "line_no", attributes_expr
        )
        batch_codes = batch.select(*FUND_KEY).distinct()
        existing = self.table.read(
            self.table.partitions_of(batch_codes),
            lambda rows: rows.join(batch_codes, FUND_KEY, "left_semi"),
        )
        current_versions = existing.where("is_current")
        new_rows = (
            join_skewed(
                batch,
                current_versions.select("amfi_code", "from_line"),
                FUND_KEY,
                "left",
            )
            .where("from_line IS NULL OR line_no > from_line")
            .selectExpr(*batch.columns, "1 AS step")
        )
        # Each fund's current version sorts first and seeds the running sum with its version number.
        rows = new_rows.unionByName(
            current_versions.selectExpr(
                "amfi_code", "from_line AS line_no", attributes_expr, "version AS step"
            )
        )
        self.table.upsert(scan_groups(rows, FUND_KEY, _versions, max_group_rows))
        return self.table.read()


def _versions(rows: DataFrame, scan: Scan) -> DataFrame:
    with_previous = scan(
        rows,
        ["line_no"],
        before=RunningAggregate("last", "attributes", include_current=False),
    )
    version_starts = with_previous.where("NOT before <=> attributes").selectExpr(
        *rows.columns, "~line_no AS backwards"
    )
    with_version = scan(
        version_starts, ["line_no"], version=RunningAggregate("sum", "step")
    )
    with_end_line = scan(
        with_version,
        ["backwards"],
        to_line=RunningAggregate("min", "line_no", include_current=False),
    )
    return with_end_line.selectExpr(
        "amfi_code",
        "int(version) AS version",
        "attributes.*",
        "line_no AS from_line",
        "to_line",
        "to_line IS NULL AS is_current",
    )
