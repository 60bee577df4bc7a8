"""Entry points for the warehouse jobs and reports.

Jobs that write output use a new work folder unless a destination is given. Individual reports run
directly on the cleaned raw data and read only the columns they need.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators.rows import row_counts
from fundloom.plans.inputs import FundData
from fundloom.plans.warehouse import reports, star
from fundloom.plans.warehouse.backfill import backfill_funds
from fundloom.plans.warehouse.constraints import count_constraint_violations
from fundloom.plans.warehouse.load import (
    TABLE_LOADS,
    Warehouse,
    load_table,
    publish_prices,
    run_load,
)
from fundloom.plans.warehouse.merges import DailyPriceStore, FundScd2Dimension
from fundloom.session import new_work_folder, run_concurrently
from fundloom.sources.csv_files import deliver_csv
from fundloom.sources.raw_folder import Overrides
from fundloom.sources.storage import join_path


def _resolve_warehouse_path(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or new_work_folder(spark, "warehouse")


def _build_table(
    spark: SparkSession, data_dir: str, warehouse: str | None, table_name: str
) -> DataFrame:
    cleaned_df = TABLE_LOADS[table_name].cleaned(FundData(spark, data_dir))
    return load_table(
        Warehouse(spark, _resolve_warehouse_path(spark, warehouse)),
        table_name,
        cleaned_df,
    )


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    processed: str | None = None,
    warehouse: str | None = None,
    overrides: Overrides = None,
) -> DataFrame:
    """Run the full batch load from raw data to cleaned files and six tables, and return each table's row count."""
    processed = processed or new_work_folder(spark, "processed")
    return run_load(
        FundData(spark, data_dir, overrides),
        processed,
        _resolve_warehouse_path(spark, warehouse),
    ).row_counts()


def build_dim_date(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the date dimension with a date range covering all prices, transactions and performance rows."""
    data = FundData(spark, data_dir)
    facts = [
        star.fact_nav(data.quotes),
        star.fact_transactions(data.transactions),
        star.fact_performance(data.performance),
    ]
    return Warehouse(spark, _resolve_warehouse_path(spark, warehouse)).replace(
        "dim_date", star.dim_date(facts)
    )


def build_dim_fund(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the fund dimension: one row per listed fund, with its latest expense ratio and AUM."""
    return _build_table(spark, data_dir, warehouse, "dim_fund")


def build_fact_nav(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the daily NAV fact table, assigning surrogate keys by fund code and date."""
    return _build_table(spark, data_dir, warehouse, "fact_nav")


def build_fact_transactions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the transaction fact table, assigning surrogate keys by fund code (nulls last), date and input order."""
    return _build_table(spark, data_dir, warehouse, "fact_transactions")


def build_fact_performance(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the performance fact table, assigning surrogate keys in input order and flagging missing metrics."""
    return _build_table(spark, data_dir, warehouse, "fact_performance")


def build_fact_aum(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the AUM fact table: one value per fund and reporting date."""
    return _build_table(spark, data_dir, warehouse, "fact_aum")


def check_constraints(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count violations of all 20 declared constraints in `warehouse`, or in a fresh load if it is not given."""
    return count_constraint_violations(
        _get_or_load_warehouse(spark, data_dir, warehouse).tables()
    )


def run_warehouse_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the ten standard reports as CSV and return their row counts.

    Runs on a fresh load if `warehouse` is not given. The six tables stay registered as views for `spark.sql`.
    """
    report_dfs = reports.build_standard_reports(
        _get_or_load_warehouse(spark, data_dir, warehouse).open_to_sql()
    )
    output = output or new_work_folder(spark, "reports")
    write_jobs = (
        partial(deliver_csv, df, join_path(output, f"{name}.csv"))
        for name, df in report_dfs.items()
    )
    return row_counts(
        dict(zip(report_dfs, run_concurrently(spark, *write_jobs))), "report"
    )


def backfill_unlisted_funds(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill and return funds referenced by facts but missing from the master, in `warehouse` or a fresh load."""
    data = FundData(spark, data_dir)
    return backfill_funds(
        _get_or_load_warehouse(spark, data_dir, warehouse), data.funds, data.payloads()
    )


def _get_or_load_warehouse(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> Warehouse:
    if warehouse:
        return Warehouse(spark, warehouse)
    return run_load(
        FundData(spark, data_dir), None, new_work_folder(spark, "warehouse")
    )


def merge_feed_into_fact_nav(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert feed prices into the stored daily NAV and return every row with its origin and merge outcome.

    New history is merged first. If `warehouse` is already loaded, the merged prices are published to its `fact_nav`.
    """
    data = FundData(spark, data_dir)
    target = Warehouse(spark, _resolve_warehouse_path(spark, warehouse))
    price_store = DailyPriceStore(spark, join_path(target.path, "daily_prices"))
    price_store.merge_history(data.observations)
    merged_df = price_store.merge_feed(data.feed_observations)
    if target.status() is not None:
        publish_prices(target, price_store.observations())
    return merged_df


def merge_fund_versions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the fund master into the SCD Type 2 fund dimension to keep a history of name and risk grade changes."""
    dimension = FundScd2Dimension(
        spark, join_path(_resolve_warehouse_path(spark, warehouse), "fund_versions")
    )
    return dimension.merge(FundData(spark, data_dir).master)


def top_funds_by_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five funds by peak reported assets under management."""
    return reports.top_funds_by_aum(star.fact_aum(FundData(spark, data_dir).aum_points))


def top_funds_by_latest_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five funds by most recently reported assets under management."""
    return reports.top_funds_by_latest_aum(
        star.fact_aum(FundData(spark, data_dir).aum_points)
    )


def monthly_avg_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed fund's average NAV per calendar month."""
    data = FundData(spark, data_dir)
    return reports.monthly_avg_nav(star.fact_nav(data.daily_nav), data.funds)


def monthly_nav_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty fund-months with the highest NAV standard deviation."""
    data = FundData(spark, data_dir)
    return reports.monthly_nav_volatility(star.fact_nav(data.daily_nav), data.funds)


def sip_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total SIP amount per year."""
    return reports.sip_totals_by_year(
        star.fact_transactions(FundData(spark, data_dir).transactions)
    )


def sip_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year growth of SIP inflows."""
    return reports.sip_growth_by_year(
        star.fact_transactions(FundData(spark, data_dir).transactions)
    )


def transactions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and total amount per investor state."""
    return reports.transactions_by_state(
        star.fact_transactions(FundData(spark, data_dir).transactions)
    )


def monthly_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total redemption amount per calendar month."""
    return reports.monthly_redemptions(
        star.fact_transactions(FundData(spark, data_dir).transactions)
    )


def funds_in_expense_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds that report an expense ratio within the valid range."""
    return reports.funds_in_expense_band(
        star.fact_performance(FundData(spark, data_dir).performance)
    )


def top_funds_by_1y_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten funds by average reported one-year return."""
    return reports.top_funds_by_1y_return(
        star.fact_performance(FundData(spark, data_dir).performance)
    )


def expense_by_fund_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fund houses by average reported expense ratio."""
    data = FundData(spark, data_dir)
    return reports.expense_by_fund_house(
        star.fact_performance(data.performance), data.funds
    )


def performance_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fund's performance rows that are missing a return or a valid expense ratio."""
    return reports.performance_anomalies(
        star.fact_performance(FundData(spark, data_dir).performance)
    )
