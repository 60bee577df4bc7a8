"""Entry points for the data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.sql import inline_table
from fundloom.plans.inputs import FundData
from fundloom.plans.quality import codes, formats, prices, profiles, transactions
from fundloom.plans.quality.summary import write_summary
from fundloom.session import new_work_folder


def data_quality_summary(
    spark: SparkSession, data_dir: str, processed: str | None = None
) -> DataFrame:
    """Profile the raw datasets, check fund code coverage, write the summary file and return its numbered lines."""
    lines = write_summary(
        FundData(spark, data_dir), processed or new_work_folder(spark, "processed")
    )
    return inline_table(
        spark, list(enumerate(lines, start=1)), "report_line int, message string"
    )


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw dataset's rows, columns, columns with missing values and duplicate rows."""
    return profiles.compute_dataset_shapes(FundData(spark, data_dir).all_datasets())


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, numeric and date values in each raw column."""
    return profiles.compute_column_stats(FundData(spark, data_dir).all_datasets())


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's type before cleaning: integer, float or text."""
    return profiles.infer_dataset_column_types(FundData(spark, data_dir).all_datasets())


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw column."""
    return profiles.estimate_column_cardinalities(
        FundData(spark, data_dir).all_datasets()
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each raw dataset in file order, unpivoted to one row per cell."""
    return profiles.preview_datasets(FundData(spark, data_dir).all_datasets())


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats in each raw dataset and how many values of each format could be parsed."""
    return formats.summarize_date_formats(FundData(spark, data_dir).datasets())


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each numeric raw column's range and its count of non-numeric values."""
    return formats.summarize_numeric_ranges(FundData(spark, data_dir).datasets())


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the padded and blank fund codes in each raw dataset with their normalized values."""
    return formats.find_untrimmed_codes(FundData(spark, data_dir).datasets())


def normalize_expense_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw expense ratio is normalized: kept, rescaled, out of range, unparseable or missing."""
    return formats.summarize_expense_ratio_normalization(
        FundData(spark, data_dir).dataset("scheme_performance")
    )


def distinct_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the master's distinct fund houses, categories, subcategories and risk grades in first-seen order."""
    return codes.get_distinct_attribute_values(FundData(spark, data_dir).master)


def profile_fund_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fund master's attribute values, code formats and code coverage in the price history."""
    data = FundData(spark, data_dir)
    return codes.build_master_profile(data.master, data.dataset("nav_history"))


def codes_missing_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds in the master that have no rows in the raw price history."""
    data = FundData(spark, data_dir)
    return codes.find_unpriced_funds(data.funds, data.dataset("nav_history"))


def orphan_fund_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fund codes referenced by price, transaction or performance rows but missing from the master."""
    data = FundData(spark, data_dir)
    return codes.find_unlisted_codes(
        data.datasets(["nav_history", "investor_transactions", "scheme_performance"]),
        data.funds,
    )


def label_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw transaction type and KYC status is standardized, to help identify unmapped labels."""
    return transactions.summarize_label_mappings(
        FundData(spark, data_dir).dataset("investor_transactions")
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected duplicate transactions, which cleaning does not remove."""
    return transactions.find_duplicate_bookings(FundData(spark, data_dir).transactions)


def nav_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fund's forward-filled day count, longest gap and longest run of unchanged prices."""
    return prices.summarize_price_gaps(FundData(spark, data_dir).observations)


def nav_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fund-days with conflicting price quotes."""
    return prices.find_restatements(FundData(spark, data_dir).quotes)


def nav_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices that are outliers against their rolling median, such as those with misplaced decimal points."""
    return prices.detect_price_spikes(FundData(spark, data_dir).observations)


def reconcile_reported_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported one-year returns with the returns computed from prices."""
    data = FundData(spark, data_dir)
    return prices.compare_reported_returns(data.performance, data.observations)
