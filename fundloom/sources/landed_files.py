"""Read small landed files (feed payloads and delivery folders) into DataFrames with one row per file.

Spark's built-in readers return no row for an empty file and skip names that start with `_` or `.`. These files
must be reported too, so tasks list the subfolders and read the files through PyArrow's file systems.
"""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.arrow import pickle_by_value
from fundloom.functions.sql import literal
from fundloom.sources import storage
from fundloom.sources.named_files import CONTINUATION_MARKER

_ENTRY_SCHEMA = "path string, modified long, is_file boolean"
_ENTRY_BATCH_SIZE = 10_000
_FILE_BATCH_SIZE = 16
# Checksum sidecar files written by Hadoop's local file system.
_CHECKSUM_GLOB = ".*.crc"


def read_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `nav_CODE.json` and `CODE.json` files as landed payloads, using the modification time as `fetched_at`."""
    file_name_expr = (
        f"substring_index(replace(path, '{CONTINUATION_MARKER}', ''), '/', -1)"
    )
    code_expr = (
        f"regexp_extract({file_name_expr}, {literal('(?s)^(?:nav_)?(.*)[.]json')}, 1)"
    )
    return _read_whole_files(spark, folder, "*.json").selectExpr(
        "xxhash64(path, modified) AS fetch_id",
        f"{storage.percent_decode_expr(code_expr)} AS scheme_code",
        "CAST(timestamp_micros(modified) AS TIMESTAMP_NTZ) AS fetched_at",
        "200 AS http_status",
        "content AS body",
    )


def read_delivered_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files under `folder` as delivered files. Files in the same subfolder share a `delivery_id`."""
    return _read_whole_files(spark, folder, "*").selectExpr(
        "xxhash64(path) AS file_id",
        "xxhash64(regexp_replace(path, '[^/]*$', '')) AS delivery_id",
        "substring_index(path, '/', -1) AS file_name",
        "content",
    )


def _read_whole_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the relative `path`, `modified` time and text `content` of each file in `folder` matching `pattern`."""
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    uri = storage.get_arrow_uri(spark, folder)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "0L AS modified", "false AS is_file"
    )
    for recursive in (False, True):
        entries_df = entries_df.mapInArrow(
            partial(pickle_by_value(_expand_folders), uri, pattern, recursive),
            _ENTRY_SCHEMA,
        )
        entries_df = entries_df.repartition(num_partitions, "path")
    files_df = entries_df.mapInArrow(
        partial(_read_files, uri), "path string, modified long, content binary"
    )
    return files_df.selectExpr(
        "path", "modified", "make_valid_utf8(string(content)) AS content"
    )


def _expand_folders(
    uri: str, pattern: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its direct children or, if `recursive`, with all files under it."""
    file_system, root = FileSystem.from_uri(uri)
    for batch in batches:
        yield batch.filter(batch["is_file"])
        for folder in (
            entry["path"] for entry in batch.to_pylist() if not entry["is_file"]
        ):
            matching_entries = (
                (
                    info.path.removeprefix(root).lstrip("/"),
                    (info.mtime_ns or 0) // 1000,
                    info.is_file,
                )
                for info in file_system.get_file_info(
                    FileSelector(f"{root}/{folder}", recursive=recursive)
                )
                if (
                    _matches_pattern(info.base_name, pattern)
                    if info.is_file
                    else not recursive
                )
            )
            for entries in batched(matching_entries, _ENTRY_BATCH_SIZE):
                yield pa.record_batch(
                    list(map(list, zip(*entries))), schema=batch.schema
                )


def _matches_pattern(name: str, pattern: str) -> bool:
    return fnmatchcase(name, pattern) and not fnmatchcase(name, _CHECKSUM_GLOB)


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)

    def read_bytes(path: str) -> bytes:
        with file_system.open_input_stream(f"{root}/{path}", compression=None) as file:
            return file.read()

    for batch in batches:
        for start in range(0, len(batch), _FILE_BATCH_SIZE):
            file_batch = batch.slice(start, _FILE_BATCH_SIZE).drop_columns("is_file")
            yield file_batch.append_column(
                "content",
                pa.array(map(read_bytes, file_batch["path"].to_pylist()), pa.binary()),
            )
