"""Read and write CSV datasets: a single file, or a folder of files with the same header."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.csv_text import split_fields
from fundloom.functions.sql import exprs, literals
from fundloom.operators.rows import block_filter_pushdown
from fundloom.session import materialize_as_parquet
from fundloom.sources.csv_records import read_records
from fundloom.sources.roles import LINE_NO, MissingColumnError
from fundloom.sources.storage import escape_glob

# Error message prefix for jobs that fail on a malformed dataset.
MALFORMED_CSV_PREFIX = "Malformed CSV dataset: "


class UnreadableDatasetError(ValueError):
    """Raised when a CSV dataset cannot be read at all."""

    def __init__(self, reason: str, path: str):
        super().__init__(f"{MALFORMED_CSV_PREFIX}{reason}. See {path}")


def read_csv(
    spark: SparkSession, path: str, line_no_from: str | None = None
) -> DataFrame:
    """Read a dataset as string columns, plus each record's starting `line_no`, numbered across all files.

    Empty fields become null, and short records are padded with nulls. An unclosed quote, a record with too many
    fields, or mismatched file headers fail the job, since values would be lost or end up in the wrong columns.
    Columns are renamed to avoid duplicates and collisions with `line_no`, so each column's metadata keeps its
    original `header`.

    If the data has its own stable line numbers, pass that column's header as `line_no_from`.
    """
    records = read_records(spark, path)
    if not records.unclosed.isEmpty():
        raise UnreadableDatasetError("a quote is never closed", path)
    first_lines_df = records.rows.groupBy("file").agg(*exprs("min(line_no) AS line_no"))
    headers_df = materialize_as_parquet(
        records.rows.join(
            materialize_as_parquet(first_lines_df), "line_no", "left_semi"
        )
    )
    distinct_headers = (
        headers_df.selectExpr(f"{split_fields('record')} AS headers").distinct().take(2)
    )
    if len(distinct_headers) != 1:
        raise UnreadableDatasetError(
            (
                "the files do not share a header"
                if distinct_headers
                else "no header record"
            ),
            path,
        )
    headers = distinct_headers[0].headers

    data_df = records.rows.join(headers_df, "line_no", "left_anti")
    data_df = block_filter_pushdown(
        data_df.selectExpr("line_no", f"{split_fields('record')} AS fields"), "fields"
    )
    extra_fields_error = _raise_malformed_expr("a record is longer than the header")
    columns = [
        F.expr(f"nullif(get(fields, {index}), '')").alias(
            name, metadata={"header": header}
        )
        for index, (name, header) in enumerate(
            zip(_make_unique_column_names(headers), headers)
        )
        if header != line_no_from
    ]
    line_no_expr = (
        LINE_NO
        if line_no_from is None
        else _explicit_line_no_expr(headers, line_no_from)
    )
    return data_df.where(
        f"if(size(fields) > {len(headers)}, {extra_fields_error}, true)"
    ).select(F.expr(line_no_expr), *columns)


def get_malformed_csv_reason(error: Exception) -> str:
    """Extract the reason from a malformed CSV error. Re-raise any other error so that it is not misreported as one."""
    if match := re.search(f"{MALFORMED_CSV_PREFIX}([a-z][^.,]*)[.]", str(error)):
        return match[1]
    raise error


def write_csv(frame: DataFrame, path: str, gzip: bool = False) -> None:
    """Overwrite a CSV dataset. Reading its files in name order preserves the row order of `frame`."""
    compression_options = (
        {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"} if gzip else {}
    )
    frame.write.mode("overwrite").options(**compression_options).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def deliver_csv(frame: DataFrame, path: str) -> DataFrame:
    """Write `frame` with `write_csv` and return the rows read back from the output files."""
    write_csv(frame, path)
    return frame.sparkSession.read.schema(frame.schema).csv(
        escape_glob(path), header=True, escape='"', multiLine=True
    )


def _make_unique_column_names(headers: list[str]) -> list[str]:
    names = [LINE_NO]
    for position, header in enumerate(headers, start=1):
        name = header or f"column_{position}"
        while name.lower() in map(str.lower, names):
            name = f"{name}_{position}"
        names.append(name)
    return names[1:]


def _explicit_line_no_expr(headers: list[str], header: str) -> str:
    if header not in headers:
        raise MissingColumnError(f"No column is headed {header}.")
    cast_expr = f"try_cast(get(fields, {headers.index(header)}) AS BIGINT)"
    return f"coalesce({cast_expr}, {_raise_malformed_expr('a record lacks its line number')}) AS {LINE_NO}"


def _raise_malformed_expr(reason: str) -> str:
    return f"raise_error(concat({literals([MALFORMED_CSV_PREFIX, reason])}, '. See line ', line_no))"
