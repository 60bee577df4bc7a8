"""Structured Streaming file sources for the raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundloom.sources import storage
from fundloom.sources.raw_folder import RawFolder

STREAM_SCHEMAS = {
    "nav_history": "line_no bigint, amfi_code string, value_date string, nav string, source_label string",
    "investor_transactions": (
        "line_no bigint, amfi_code string, investor_id string, transaction_date string, transaction_type string, "
        "amount string, units string, price string, state string, kyc_status string"
    ),
    "nav_payloads": "fetch_id bigint, scheme_code string, fetched_at timestamp_ntz, http_status int, body string",
}


def read_stream(
    raw_folder: RawFolder, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table from `STREAM_SCHEMAS` as a stream. By default, each micro-batch includes all new files."""
    path = raw_folder.table_path(table_name)
    pattern = storage.escape_glob(path)
    if storage.is_file(raw_folder.spark, path):
        # The file source requires a folder or a glob, so express a single file as a glob that matches it.
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    reader = raw_folder.spark.readStream.schema(STREAM_SCHEMAS[table_name])
    # Never skip files based on age: a file copied in late may keep an old modification time.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(pattern)
