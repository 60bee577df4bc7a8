"""Profile the columns of raw CSV files with arbitrary schemas, or stage their values as one row per cell."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.csv_text import split_fields
from fundloom.functions.sql import exprs, literal, map_lookup
from fundloom.functions.text import as_written, inferred_type
from fundloom.operators.joins import join_skewed
from fundloom.operators.running import add_group_row_numbers
from fundloom.plans.deliveries.files import IS_CSV, PARSE_ERROR_MESSAGES, parse_files
from fundloom.session import run_concurrently, materialize_as_parquet
from fundloom.sources import storage
from fundloom.sources.csv_records import read_records
from fundloom.sources.tables import create_empty_table, replace_table

PREVIEW_ROWS = 5

_FILE_KEY_COLUMNS = ["file_id", "delivery_id", "file_name"]


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV files, split into file metadata, records and raw text.

    - `files`: each file's `file_id`, `delivery_id` and `file_name`, with its `header` or, if unreadable, `problem`.
    - `records`: the `file_id`, `header`, `record_no` and `fields` of the data records of readable files.
    - `texts`: each file's raw `text` in chunks; concatenating them in `part_no` order reconstructs the file.
    """

    files: DataFrame
    records: DataFrame
    texts: DataFrame

    @classmethod
    def of_table(cls, files_df: DataFrame) -> CsvFiles:
        """Parse the CSV files in a table with one row per delivered file."""
        parsed_df = materialize_as_parquet(parse_files(files_df.where(IS_CSV)))
        error_code_expr = map_lookup(
            {message: code for code, message in PARSE_ERROR_MESSAGES.items()}, "fault"
        )
        records_df = parsed_df.selectExpr(
            "file_id", "header", "posexplode(records) AS (place, fields)"
        )
        return cls(
            parsed_df.selectExpr(
                *_FILE_KEY_COLUMNS, "header", f"{error_code_expr} AS problem"
            ),
            records_df.selectExpr(
                "file_id", "header", "place + 1L AS record_no", "fields"
            ),
            files_df.selectExpr("file_id", "1L AS part_no", "content AS text"),
        )

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str) -> CsvFiles:
        """Read the `*.csv` files in a folder and assign them to delivery 0. Supports files of any size."""
        paths = {
            name: storage.join_path(folder, name)
            for name in storage.list_names(spark, folder)
        }
        paths = {
            name: path
            for name, path in paths.items()
            if name.endswith(".csv") and storage.is_file(spark, path)
        }
        if not paths:
            schema = (
                "file_id bigint, delivery_id bigint, file_name string, content string"
            )
            return cls.of_table(create_empty_table(spark, schema))
        read_result = read_records(spark, *paths.values())
        file_id_expr = f"xxhash64(substring_index({storage.percent_decode_expr('file')}, '/', -1)) AS file_id"
        rows_df = materialize_as_parquet(
            read_result.rows.selectExpr(
                file_id_expr, "line_no", f"{split_fields('record')} AS fields"
            )
        )

        shapes_df = rows_df.groupBy("file_id").agg(
            *exprs("min_by(fields, line_no) AS first", "max(size(fields)) AS widest")
        )
        error_code_expr = """CASE WHEN unclosed THEN 'unclosed_quote' WHEN first IS NULL THEN 'no_record'
                          WHEN widest > size(first) THEN 'long_record' END AS problem"""
        files_df = materialize_as_parquet(
            spark.createDataFrame([(name,) for name in paths], "file_name string")
            .selectExpr(
                "xxhash64(file_name) AS file_id", "0L AS delivery_id", "file_name"
            )
            .join(shapes_df, "file_id", "left")
            .join(
                read_result.unclosed.selectExpr(file_id_expr, "true AS unclosed"),
                "file_id",
                "left",
            )
            .selectExpr(
                *_FILE_KEY_COLUMNS,
                error_code_expr,
                "if(problem IS NULL, first, NULL) AS header",
            )
        )
        data_rows_df = add_group_row_numbers(
            rows_df, ["file_id"], ["line_no"], "place"
        ).where("place > 1")
        records_df = join_skewed(
            data_rows_df, files_df.where("problem IS NULL"), ["file_id"]
        )
        return cls(
            files_df,
            records_df.selectExpr(
                "file_id", "header", "place - 1 AS record_no", "fields"
            ),
            read_result.lines.selectExpr(
                file_id_expr, "line_no AS part_no", "text"
            ).union(files_df.selectExpr("file_id", "0L", "''")),
        )

    @property
    def unreadable(self) -> DataFrame:
        """The files that failed to parse, with the error code in `problem`."""
        return self.files.where("problem IS NOT NULL").select(
            *_FILE_KEY_COLUMNS, "problem"
        )

    @property
    def cells(self) -> DataFrame:
        """One row per data record and header field; `value` is null where it is missing."""
        exploded_df = self.records.selectExpr(
            "file_id", "record_no", "fields", "posexplode(header) AS (place, name)"
        )
        value_expr = f"{as_written('get(fields, place)')} AS value"
        return exploded_df.selectExpr(
            "file_id",
            "record_no",
            "place + 1 AS column_no",
            "name AS header",
            value_expr,
        )


def describe_files(csv_files: CsvFiles) -> DataFrame:
    """Return one row per file and column with the file's shape, the inferred type and the first values.

    An unreadable file gets a single placeholder row.
    """
    preview_cols = [f"value_{record_no}" for record_no in range(1, PREVIEW_ROWS + 1)]
    column_stats_df = csv_files.cells.groupBy("file_id", "column_no").agg(
        *exprs(
            "count(*) AS n_rows",
            f"{inferred_type('value')} AS inferred_type",
            *(
                f"max(if(record_no = {record_no}, value, NULL)) AS {name}"
                for record_no, name in enumerate(preview_cols, start=1)
            ),
        )
    )
    columns_df = csv_files.files.selectExpr(
        "*", "posexplode_outer(header) AS (place, name)"
    )
    columns_df = columns_df.selectExpr(
        "*", "coalesce(place + 1, 0) AS column_no", "array_size(header) AS n_columns"
    )
    return columns_df.join(
        column_stats_df, ["file_id", "column_no"], "left"
    ).selectExpr(
        "file_id",
        "delivery_id",
        "left(file_name, length(file_name) - 4) AS dataset",
        _default_if_readable_expr("n_rows", 0),
        "n_columns",
        "column_no",
        "name AS header",
        _default_if_readable_expr("inferred_type", "text"),
        *preview_cols,
    )


def stage_files(csv_files: CsvFiles, processed: str) -> DataFrame:
    """Overwrite `processed/staged_records` with all cells and `processed/quarantined_files` with unreadable files.

    Returns the staged cells, plus one row per quarantined file with its `problem`.
    """
    quarantined_df = csv_files.texts.join(csv_files.unreadable, "file_id")
    cells_df, _ = run_concurrently(
        quarantined_df.sparkSession,
        lambda: replace_table(
            csv_files.cells, storage.join_path(processed, "staged_records")
        ),
        lambda: replace_table(
            quarantined_df, storage.join_path(processed, "quarantined_files")
        ),
    )
    errors_df = csv_files.unreadable.selectExpr(
        "file_id", "0L AS record_no", "0 AS column_no", "problem"
    )
    return cells_df.unionByName(errors_df, allowMissingColumns=True)


def _default_if_readable_expr(col_name: str, default: str | int) -> str:
    return f"coalesce({col_name}, if(problem IS NULL, {literal(default)}, NULL)) AS {col_name}"
