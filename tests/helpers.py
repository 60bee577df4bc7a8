"""Test helpers for building small raw folders and comparing results."""

import csv
import io
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fundloom import crosscheck

TEXT_COLUMNS = {
    "fund_master": "amfi_code scheme_name fund_house category subcategory risk_grade",
    "nav_history": "amfi_code value_date nav source_label",
    "investor_transactions": (
        "amfi_code investor_id transaction_date transaction_type amount units price state kyc_status"
    ),
    "scheme_performance": (
        "amfi_code as_of_date return_1m return_3m return_6m return_1y return_3y return_5y expense_ratio aum"
    ),
}
SCHEMAS = {
    **{
        name: pa.schema(
            {"line_no": pa.int64(), **dict.fromkeys(columns.split(), pa.string())}
        )
        for name, columns in TEXT_COLUMNS.items()
    },
    "feed_schemes": pa.schema({"scheme_name": pa.string(), "scheme_code": pa.string()}),
    "nav_payloads": pa.schema(
        {
            "fetch_id": pa.int64(),
            "scheme_code": pa.string(),
            "fetched_at": pa.timestamp("us"),
            "http_status": pa.int32(),
            "body": pa.string(),
        }
    ),
    "delivery_files": pa.schema(
        {
            "file_id": pa.int64(),
            "delivery_id": pa.int64(),
            "file_name": pa.string(),
            "content": pa.string(),
        }
    ),
}


def make_raw_table(name, rows) -> pa.Table:
    """Build a raw table from tuples, padding short rows with nulls and adding `line_no` to core datasets."""
    if name in TEXT_COLUMNS:
        rows = [(line_no, *row) for line_no, row in enumerate(rows, start=1)]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def write_raw_folder(path: Path, **tables) -> str:
    """Write all seven raw tables to `path`. Omitted tables are written empty."""
    path.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_raw_table(name, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def run_duckdb_query(folder, sql: str):
    """Run SQL in DuckDB against a raw folder's tables and return the column names and rows."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def stated(folder, name: str, query: str = "SELECT * FROM stated") -> list[tuple]:
    """Return the rows of `query`, run with the named cross-check statement as the CTE `stated`."""
    return run_duckdb_query(
        folder, f"WITH stated AS ({crosscheck.statement(name)}) {query}"
    )[1]


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_explain_output(df, mode: str = "simple") -> str:
    """Return the query plan printed by `df.explain`."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def measure_max_shuffle_rows(df) -> float:
    """Execute `df` and return the row count of its largest shuffle, to three significant digits."""
    df.collect()
    return max(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage .*rowCount=([\d.E+]+)",
                get_explain_output(df, "formatted"),
            ),
        )
    )


def assert_rows_equal(actual, expected, ordered=False, tolerance=1e-9):
    """Assert that the rows match, comparing floats within a relative or absolute `tolerance`."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _rows_are_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _rows_are_close(actual_row, expected_row, tolerance):
    return len(actual_row) == len(expected_row) and all(
        (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(actual_row, expected_row)
    )


def read_csv_rows(path: Path) -> list[dict]:
    """Read records from a CSV file, or from a Spark output folder in part-file order."""
    records = []
    for part_file in sorted(path.glob("part-*")) if path.is_dir() else [path]:
        with part_file.open(newline="", encoding="utf-8") as handle:
            records += csv.DictReader(handle)
    return records
