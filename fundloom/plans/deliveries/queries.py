"""Entry points for the delivery jobs. Jobs that write output use a new work folder if `processed` is not given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundloom.plans.deliveries.cleaning import clean_deliveries
from fundloom.plans.deliveries.files import (
    infer_file_column_types,
    build_file_inventory,
    resolve_role_bindings,
)
from fundloom.plans.deliveries.matching import match_delivered_names
from fundloom.plans.deliveries.report import build_delivery_report
from fundloom.plans.deliveries.staging import CsvFiles, describe_files, stage_files
from fundloom.plans.inputs import FundData
from fundloom.session import new_work_folder
from fundloom.sources.csv_files import write_csv
from fundloom.sources.storage import join_path


def scan_dataset_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered CSV file's dataset kind, readability and shape."""
    return build_file_inventory(FundData(spark, data_dir).deliveries())


def bind_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map roles to columns in each delivered file, exposing missing and ambiguous headers."""
    return resolve_role_bindings(FundData(spark, data_dir).deliveries())


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and missing value count for every column of every delivered CSV file."""
    return infer_file_column_types(FundData(spark, data_dir).deliveries())


def describe_csv_folder(
    spark: SparkSession,
    data_dir: str,
    csv_folder: str | None = None,
    processed: str | None = None,
) -> DataFrame:
    """Return the shape, column types and first five rows of each delivered CSV file, or each one in `csv_folder`.

    Unreadable files and their parse errors are listed in `processed/unreadable_files.csv`.
    """
    csv_files = _load_csv_files(spark, data_dir, csv_folder)
    write_csv(
        csv_files.unreadable,
        join_path(
            processed or new_work_folder(spark, "processed"), "unreadable_files.csv"
        ),
    )
    return describe_files(csv_files)


def stage_csv_records(
    spark: SparkSession,
    data_dir: str,
    csv_folder: str | None = None,
    processed: str | None = None,
) -> DataFrame:
    """Stage every cell of the delivered CSV files, or of those in `csv_folder`, and quarantine malformed files."""
    return stage_files(
        _load_csv_files(spark, data_dir, csv_folder),
        processed or new_work_folder(spark, "processed"),
    )


def delivery_quality_report(
    spark: SparkSession, data_dir: str, processed: str | None = None
) -> DataFrame:
    """Return the data quality findings for every delivered file and folder, and write a text summary per folder."""
    return build_delivery_report(
        FundData(spark, data_dir).deliveries(),
        processed or new_work_folder(spark, "processed"),
    )


def clean_delivered_nav(
    spark: SparkSession, data_dir: str, processed: str | None = None
) -> DataFrame:
    """Clean and forward-fill all delivered NAV files, handling varying headers, and write the result as CSV."""
    return _run_delivery_cleaning(spark, data_dir, processed, "history")


def clean_delivered_transactions(
    spark: SparkSession, data_dir: str, processed: str | None = None
) -> DataFrame:
    """Conform all delivered transaction files to a common schema, clean them and write the result as CSV."""
    return _run_delivery_cleaning(spark, data_dir, processed, "transactions")


def clean_delivered_performance(
    spark: SparkSession, data_dir: str, processed: str | None = None
) -> DataFrame:
    """Clean all delivered performance files, detecting return columns by header, and write the result as CSV."""
    return _run_delivery_cleaning(spark, data_dir, processed, "performance")


def match_scheme_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match delivered master records with a missing or unknown code to the fund master by name."""
    data = FundData(spark, data_dir)
    return match_delivered_names(data.deliveries(), data.master)


def _load_csv_files(
    spark: SparkSession, data_dir: str, csv_folder: str | None
) -> CsvFiles:
    if csv_folder:
        return CsvFiles.of_folder(spark, csv_folder)
    return CsvFiles.of_table(FundData(spark, data_dir).deliveries())


def _run_delivery_cleaning(
    spark: SparkSession, data_dir: str, processed: str | None, kind: str
) -> DataFrame:
    files_df = FundData(spark, data_dir).deliveries()
    return clean_deliveries(
        files_df, kind, processed or new_work_folder(spark, "processed")
    )
