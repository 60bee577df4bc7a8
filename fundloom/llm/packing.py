"""Pack tokenized documents into training sequences with bounded-space best fit (Csirik and Johnson 1991)."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fundloom.llm.batches import slice_batches
from fundloom.llm.byte_bpe import ByteBpe
from fundloom.llm.corpus import TEXT
from fundloom.session import materialize_as_parquet

PARTITIONS_PER_MERGE = 64

_SLICE_BYTES = 8 << 20
# A sequence id holds the partition id in its high bits and a per-partition counter in this many low bits.
_LOCAL_ID_BITS = 32

_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "pieces": pa.list_(_PIECE_TYPE),
        "token_ids": pa.binary(),
        "leftover": pa.bool_(),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of token `ids`, beginning at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


@dataclass
class Window:
    """A sequence under construction. `room` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)
    leftover: bool = False

    def take(self, piece: Piece) -> Piece:
        """Append as much of `piece` as fits and return the remainder."""
        head = piece.ids[: self.room]
        remainder = piece.ids[self.room :]
        self.pieces.append(piece._replace(ids=head.copy()))
        self.room -= len(head)
        return piece._replace(start=piece.start + len(head), ids=remainder)


def pack_sequences(
    docs: DataFrame,
    tokenizer: str | Path,
    end_id: int,
    length: int = 2048,
    open_windows: int = 64,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and pack them into sequences of at most `length` tokens.

    Returns one row per sequence: a unique `sequence_id`, its `token_ids` (unpadded, little-endian 32-bit) and the
    document `pieces` it contains. `tokenizer` is the path to a byte-level BPE `.json` file. An empty text produces
    only `end_id`. Input rows are not deduplicated.

    Each partition is packed independently with `pack_online`, so text is never shuffled. Windows still open at the
    end of a partition are merged in groups of `PARTITIONS_PER_MERGE` partitions.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("length and open_windows must be positive")
    encoder = ByteBpe(Path(tokenizer).read_bytes())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenize_batches(batches, encoder, end_id)
        sequence_ids = count(TaskContext.get().partitionId() << _LOCAL_ID_BITS)
        for windows in batched(
            pack_online(documents, length, open_windows, max_padding), 512
        ):
            yield _windows_to_batch(windows, sequence_ids)

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        rows = leftovers.sort_by("sequence_id").to_pylist()
        merged_windows = merge_windows(
            [_row_to_window(row, length) for row in rows], length
        )
        return pa.table(
            _windows_to_batch(merged_windows, (row["sequence_id"] for row in rows))
        )

    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    packed_df = materialize_as_parquet(
        docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text").mapInArrow(
            pack_partition, schema
        )
    )
    merge_key = f"shiftright(sequence_id, {_LOCAL_ID_BITS}) DIV {PARTITIONS_PER_MERGE} AS neighbours"
    merged_df = (
        packed_df.where("leftover")
        .selectExpr("*", merge_key)
        .groupBy("neighbours")
        .applyInArrow(merge_leftovers, schema)
    )
    return packed_df.where("NOT leftover").union(merged_df).drop("leftover")


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack_sequences` into one row per piece, with a CRC32 of its packed token ids."""
    checksum = "crc32(substring(token_ids, int(4 * p.offset + 1), int(4 * p.length)))"
    pieces_df = sequences.selectExpr(
        "sequence_id",
        f"inline(transform(pieces, p -> struct(p, {checksum}))) AS (p, crc)",
    )
    return pieces_df.selectExpr(
        "p.doc_id",
        "p.start",
        "p.length",
        "crc AS ids_crc32",
        "p.doc_tokens",
        "sequence_id",
        "p.offset",
    )


def pack_online(
    documents: Iterable[Piece], length: int, open_windows: int, max_padding: int
) -> Iterator[Window]:
    """Assign each document to the best-fitting open window, opening a new one if it fits in none.

    At the `open_windows` limit, the fullest window is emitted first. If that window would need more than
    `max_padding` padding tokens, it is filled with the start of the document. Otherwise, only documents longer
    than `length` are split.
    """
    windows: list[Window] = []
    by_capacity = attrgetter("room")
    for piece in documents:
        while len(piece.ids):
            best_fit_idx = bisect_left(windows, len(piece.ids), key=by_capacity)
            if best_fit_idx < len(windows):
                window = windows.pop(best_fit_idx)
            elif len(windows) < open_windows or len(piece.ids) >= length:
                window = Window(length)
            elif windows[0].room <= max_padding:
                yield windows.pop(0)
                continue
            else:
                window = windows.pop(0)
            piece = window.take(piece)
            if window.room:
                insort(windows, window, key=by_capacity)
            else:
                yield window
    for window in windows:
        window.leftover = True
        yield window


def merge_windows(windows: list[Window], length: int) -> list[Window]:
    """Compact into the fewest windows by repacking the emptiest ones. A piece is split only if it fits in no window."""
    by_capacity = attrgetter("room")
    windows = sorted(windows, key=by_capacity)
    n_targets = math.ceil(sum(length - window.room for window in windows) / length)
    targets = windows[:n_targets]
    pending_pieces = [
        piece for window in windows[n_targets:] for piece in window.pieces
    ]
    for piece in sorted(pending_pieces, key=lambda piece: -len(piece.ids)):
        while len(piece.ids):
            window = targets.pop(
                min(
                    bisect_left(targets, len(piece.ids), key=by_capacity), n_targets - 1
                )
            )
            piece = window.take(piece)
            insort(targets, window, key=by_capacity)
    return targets


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: ByteBpe, end_id: int
) -> Iterator[Piece]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            yield Piece(
                doc_id,
                len(ids) + 1,
                0,
                np.append(ids.values.to_numpy(), end_id).astype("<u4"),
            )


def _windows_to_batch(
    windows: Iterable[Window], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for window in windows:
        pieces, offset = [], 0
        for piece in window.pieces:
            pieces.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        rows.append(
            (
                next(sequence_ids),
                pieces,
                b"".join(piece.ids for piece in window.pieces),
                window.leftover,
            )
        )
    return pa.record_batch(list(map(list, zip(*rows))), schema=_SEQUENCE_SCHEMA)


def _row_to_window(row: dict, length: int) -> Window:
    ids = np.frombuffer(row["token_ids"], "<u4")
    pieces = [
        Piece(
            piece["doc_id"],
            piece["doc_tokens"],
            piece["start"],
            ids[piece["offset"] :][: piece["length"]],
        )
        for piece in row["pieces"]
    ]
    return Window(length - len(ids), pieces)
