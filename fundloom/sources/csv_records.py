"""Split CSV files of any size into records in parallel, with support for multiline quoted fields.

Files are read as plain text, which Spark can split at any line. Whether a line starts inside a quoted field depends
on all preceding lines, but each line's effect on the quote state (keep, set or toggle) can be computed independently.
A running aggregate over these effects identifies multiline records, and only their lines are concatenated.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.csv_text import ends_inside_quote, split_lines
from fundloom.functions.sql import exprs, literal
from fundloom.operators.joins import broadcast_if_small
from fundloom.operators.running import (
    MAX_GROUP_ROWS,
    RunningAggregate,
    Scan,
    scan_groups,
)
from fundloom.session import materialize_as_parquet
from fundloom.sources import storage

_SNIFF_BYTES = 1 << 16
# Fixed-width join key for an input split: the task's partition ID and a hash of the file and split offset.
_SPLIT_KEY = ["task", "part"]


@dataclass(frozen=True)
class CsvRecords:
    """Raw `lines` (column `text`), assembled `rows` (column `record`), and files with an `unclosed` quote.

    Each DataFrame has a `file` column with the source URI. `line_no` is 1-based and runs across all files in name
    order; a record takes the number of its first line. Rows from a file with an unclosed quote are invalid.
    """

    lines: DataFrame
    rows: DataFrame
    unclosed: DataFrame


def read_records(
    spark: SparkSession, *paths: str, max_group_rows: int = MAX_GROUP_ROWS
) -> CsvRecords:
    """Read CSV records from files or folders. LF, CRLF and CR line endings may be mixed; empty lines are skipped."""
    lines_df = _read_numbered_lines(spark, paths)
    if lines_df.where("opens").isEmpty():
        return CsvRecords(
            lines_df,
            _lines_to_records(lines_df),
            lines_df.select("file").where("false"),
        )

    effects = lines_df.where("opens OR NOT stays_open").drop("text")
    transitions_df = materialize_as_parquet(
        scan_groups(effects, ["file"], _find_quote_transitions, max_group_rows)
    )
    spans_df = transitions_df.where("NOT inside").selectExpr(
        "start", "explode(sequence(start, line_no)) AS line_no"
    )
    multiline_df = (
        lines_df.join(spans_df, "line_no")
        .groupBy("file", "start")
        .agg(
            *exprs(
                "array_join(sort_array(collect_list(struct(line_no, text))).text, '') AS text"
            )
        )
        .withColumnRenamed("start", "line_no")
    )
    final_states_df = transitions_df.groupBy("file").agg(
        *exprs("max_by(inside, line_no) AS inside")
    )
    records_df = _lines_to_records(
        lines_df.join(spans_df, "line_no", "left_anti")
    ).union(_lines_to_records(multiline_df))
    return CsvRecords(
        lines_df, records_df, final_states_df.where("inside").select("file")
    )


def _read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and number all lines, keeping their line endings.

    `opens` and `stays_open` indicate whether a line ends inside a quote when it starts outside or inside one,
    respectively. Lines are materialized first so that executor loss or different split sizes cannot renumber them.
    """
    chunks_df = _read_text_chunks(spark, paths)
    lines_df = materialize_as_parquet(
        chunks_df.selectExpr(
            "file", "split", f"explode({split_lines('piece')}) AS text"
        ).selectExpr(
            "*",
            "spark_partition_id() AS task",
            "xxhash64(file, split) AS part",
            "monotonically_increasing_id() AS place",
            f"{ends_inside_quote('text')} AS opens",
            f"{ends_inside_quote('text', starts_inside=True)} AS stays_open",
        )
    )
    splits_df = lines_df.groupBy("file", "split", *_SPLIT_KEY).agg(
        *exprs("count(*) AS n_lines", "max(place) AS last_place")
    )
    split_ends_df = scan_groups(
        splits_df.selectExpr(
            "*", f"{storage.percent_decode_expr('file')} AS name", "true AS dataset"
        ),
        ["dataset"],
        lambda df, scan: scan(
            df, ["name", "split"], last_line=RunningAggregate("sum", "n_lines")
        ),
    )
    offsets_df = broadcast_if_small(
        materialize_as_parquet(
            split_ends_df.selectExpr(*_SPLIT_KEY, "last_line - last_place AS shift")
        )
    )
    return lines_df.join(offsets_df, _SPLIT_KEY).selectExpr(
        "file", "place + shift AS line_no", "text", "opens", "stays_open"
    )


def _read_text_chunks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the text in order, splitting after each LF, or after each CR if the files appear to use CR line endings."""
    sample_bytes = storage.read_first_bytes(spark, paths[0], _SNIFF_BYTES)
    separator = (
        "\r" if sample_bytes.count(b"\r") > 2 * sample_bytes.count(b"\n") else "\n"
    )

    def read_chunks(
        locations: list[str], file_expr: str, options: dict[str, str]
    ) -> DataFrame:
        text_df = spark.read.options(**options).text(
            locations, lineSep=separator, recursiveFileLookup=True
        )
        chunk_expr = f"make_valid_utf8(value) || {literal(separator)} AS piece"
        return text_df.selectExpr(
            f"{file_expr} AS file", "_metadata.file_block_start AS split", chunk_expr
        )

    # Spark skips names starting with `_` or `.` even when passed explicitly, so mount them under a ViewFs alias.
    hidden_paths = {
        path
        for path in paths
        if path.rstrip("/").rpartition("/")[2].startswith(("_", "."))
    }
    visible_paths = [
        storage.escape_glob(path) for path in paths if path not in hidden_paths
    ]
    chunk_dfs = (
        [read_chunks(visible_paths, "_metadata.file_path", {})] if visible_paths else []
    )
    for path in sorted(hidden_paths):
        mount_table = f"csv{uuid.uuid4().hex}"
        uri = storage.get_uri(spark, path)
        file_expr = f"replace(_metadata.file_path, 'viewfs://{mount_table}/data', {literal(uri)})"
        chunk_dfs.append(
            read_chunks(
                [f"viewfs://{mount_table}/data"],
                file_expr,
                {f"fs.viewfs.mounttable.{mount_table}.link./data": uri},
            )
        )
    return reduce(DataFrame.union, chunk_dfs)


def _find_quote_transitions(effects: DataFrame, scan: Scan) -> DataFrame:
    """Return the lines that change the quote state, with the new state (`inside`) and their record's `start` line."""
    order_by = ["line_no"]
    flips_df = scan(
        effects,
        order_by,
        flips=RunningAggregate("sum", "int(opens AND NOT stays_open)"),
    )
    baseline_df = scan(
        flips_df,
        order_by,
        base=RunningAggregate(
            "last", "if(opens = stays_open, int(opens) - flips, NULL)"
        ),
    )
    states_df = baseline_df.selectExpr(
        "file", "line_no", "(coalesce(base, 0) + flips) % 2 = 1 AS inside"
    )
    lagged_df = scan(
        states_df,
        order_by,
        was_inside=RunningAggregate("last", "inside", include_current=False),
    )
    transitions_df = lagged_df.where("inside != coalesce(was_inside, false)").drop(
        "was_inside"
    )
    return scan(
        transitions_df,
        order_by,
        start=RunningAggregate("max", "if(inside, line_no, NULL)"),
    )


def _lines_to_records(lines_df: DataFrame) -> DataFrame:
    return lines_df.selectExpr(
        "file", "line_no", r"trim(TRAILING '\r\n' FROM text) AS record"
    ).where("record != ''")
