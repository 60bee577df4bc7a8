"""Write one small file per row, using a file name taken from the row.

Spark's built-in writers generate their own file names and commit folders sequentially from a single process. With
one file per scheme or delivery, that commit becomes the bottleneck, so each task writes its files directly through
PyArrow's file systems: local or mounted folders, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from fundloom.functions.arrow import pickle_by_value
from fundloom.sources import storage

# File names are limited to 255 bytes, so longer stems are split across nested folders ending with this marker.
CONTINUATION_MARKER = "+/"
_MAX_PART_BYTES = 240


def encode_name_part_expr(text_expr: str) -> str:
    """Return a SQL expression that percent-encodes text for use in a file name, including `/` and the `_` delimiter."""
    return f"replace(replace(replace(url_encode({text_expr}), '_', '%5F'), '*', '%2A'), '+', '%20')"


def write_named_files(files_df: DataFrame, folder: str) -> None:
    """Create or overwrite `folder/STEM.EXTENSION` with the `text` of each row, leaving other files unchanged.

    Stems must be unique and are never truncated (see `build_relative_path`). Writes are idempotent: if a task
    fails or is killed midway, its retry rewrites the same files in full.
    """
    storage.make_folder(files_df.sparkSession, folder)
    write_partition = partial(
        pickle_by_value(_write_batches),
        storage.get_arrow_uri(files_df.sparkSession, folder),
    )
    files_df.mapInArrow(write_partition, "stem string").write.format("noop").mode(
        "append"
    ).save()


def build_relative_path(stem: str, extension: str) -> str:
    """Return a file's path relative to its folder. Removing every `CONTINUATION_MARKER` restores the full file name."""
    parts, remaining = [], stem.replace("/", "%2F")
    while remaining:
        parts.append(
            remaining[:_MAX_PART_BYTES]
            .encode()[:_MAX_PART_BYTES]
            .decode(errors="ignore")
        )
        remaining = remaining[len(parts[-1]) :]
    return f"{CONTINUATION_MARKER.join(parts)}.{extension}"


def _write_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    for batch in batches:
        for stem, extension, text in zip(
            batch["stem"].to_pylist(), batch["extension"].to_pylist(), batch["text"]
        ):
            path = build_relative_path(stem, extension)
            if parent := path.rpartition("/")[0]:
                file_system.create_dir(f"{folder}/{parent}")
            with file_system.open_output_stream(
                f"{folder}/{path}", compression=None
            ) as file:
                file.write(text.as_buffer())
        yield batch.select(["stem"])
