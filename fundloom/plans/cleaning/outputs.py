"""Write the cleaned datasets as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundloom.sources.csv_files import write_csv
from fundloom.sources.storage import join_path

# Datasets with more rows than this are written as `.csv.gz` files. The default is the row limit of a spreadsheet.
PLAIN_ROWS_SETTING = "spark.fundloom.maxPlainCsvRows"
_DEFAULT_PLAIN_ROWS = str(1 << 20)


def write_cleaned(
    cleaned: DataFrame, processed: str, dataset: str, n_rows: int = 0
) -> None:
    """Overwrite `processed/DATASET_cleaned.csv`, a directory of CSV files, preserving the row order of `cleaned`.

    The files are gzipped if `n_rows` is given and exceeds the session's row limit for uncompressed output.
    """
    max_plain_rows = int(
        cleaned.sparkSession.conf.get(PLAIN_ROWS_SETTING, _DEFAULT_PLAIN_ROWS)
    )
    write_csv(
        cleaned,
        join_path(processed, f"{dataset}_cleaned.csv"),
        gzip=n_rows > max_plain_rows,
    )
