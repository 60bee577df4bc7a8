"""Encoding texts to SentencePiece ids and back, for unigram and BPE models.

The `sentencepiece` library loads the model and normalises text. Segmentation and decoding are implemented here,
vectorised over Arrow batches, and produce the same ids and texts as the library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fundloom.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    chunk_by_size,
    split_pretokens,
    to_utf8_bytes,
)
from fundloom.llm.corpus import TEXT
from fundloom.llm.piece_lattice import PieceLattice

_SPACE_MARK = "▁"
_SLICE_BYTES = 8 << 20
_LATTICE_BYTES = 128 << 10
_DECODE_BATCH_SIZE = 1 << 19


def encode_texts(
    docs: DataFrame, model_path: str | Path, verify: bool = False
) -> DataFrame:
    """Return each document's `doc_id` and token `ids`, without BOS or EOS tokens. An empty text has no ids.

    With `verify`, the ids are also decoded, and `round_trip` indicates whether the result equals the input. It is
    false if the model normalises the text, a character is out of vocabulary, or the text contains the model's
    whitespace marker `▁`.
    """
    codec = PieceCodec(Path(model_path).read_bytes())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            columns = {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
            if verify:
                columns["round_trip"] = pc.equal(
                    codec.decode(columns["ids"]), batch["text"].cast(pa.binary())
                )
            yield pa.record_batch(columns)

    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
    return texts_df.mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>" + (", round_trip boolean" if verify else ""),
    )


def decode_ids(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    A null list decodes to an empty text, null and control ids are skipped, and invalid UTF-8 becomes U+FFFD.
    An out-of-vocabulary id is decoded as the unknown piece.
    """
    codec = PieceCodec(Path(model_path).read_bytes())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "array_compact(coalesce(ids, array())) AS ids"
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text binary").selectExpr(
        "doc_id", f"{TEXT} AS text"
    )


class PieceCodec:
    """Batch encoder and decoder for a SentencePiece model.

    Pieces must not span words, and all pieces of a BPE model must come from merges.
    """

    def __init__(self, model_proto: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model_proto)
        piece_to_id, byte_ids, surfaces = {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                piece_to_id[piece] = piece_id
                surfaces.append(piece.encode())
        if any(re.search("[^ ] ", piece) for piece in piece_to_id):
            raise ValueError("The pieces of this model span words.")

        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(surfaces))],
            np.float32,
        )
        self.lattice = PieceLattice(
            piece_to_id, scores, processor.unk_id(), _is_bpe(processor)
        )
        self.byte_ids = (
            np.array([byte_ids[byte] for byte in range(256)]) if byte_ids else None
        )
        # Decoding strips the dummy prefix space from a text's first piece. Store those forms after the regular ones.
        initial_surfaces = [
            (
                surface
                if processor.is_byte(piece_id)
                else processor.decode([piece_id]).encode()
            )
            for piece_id, surface in enumerate(surfaces)
        ]
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self.is_visible = np.array([bool(surface) for surface in surfaces])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, segmenting each distinct word in the batch only once."""
        normalised = [
            self.library.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        words = split_pretokens(pa.array(normalised, pa.string()))
        chunks = chunk_by_size(
            pc.binary_length(words.distinct).to_numpy(), _LATTICE_BYTES
        )
        encoded = [
            self._encode_words(words.distinct[start:end]) for start, end in chunks
        ]
        return words.expanded(
            pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        chunks = chunk_by_size(id_lists.value_lengths().to_numpy(), _DECODE_BATCH_SIZE)
        return pa.chunked_array(
            [self._decode(id_lists[start:end]) for start, end in chunks], pa.binary()
        ).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words to token ids.

        Unknown characters use byte fallback. If the model has no byte pieces, each run becomes one unknown piece.
        """
        pieces, code_points, offsets = self.lattice.segment(words)
        is_unknown = pieces == self.lattice.unknown
        id_counts = np.ones(len(pieces), int)
        if self.byte_ids is None:
            id_counts[1:] = ~(is_unknown[1:] & is_unknown[:-1])
            id_counts[offsets[:-1]] = 1
            ids = np.repeat(pieces, id_counts)
        else:
            utf8_bytes, byte_offsets = to_utf8_bytes(
                pa.array(map(chr, code_points[is_unknown].tolist()), pa.string())
            )
            id_counts[is_unknown] = np.diff(byte_offsets)
            ids = np.repeat(pieces, id_counts)
            ids[
                concat_ranges(
                    lengths_to_offsets(id_counts)[:-1][is_unknown],
                    id_counts[is_unknown],
                )
            ] = self.byte_ids[utf8_bytes]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(id_counts)[offsets], ids.astype(np.int32)
        )

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self.is_visible)
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.lattice.unknown)
        visible_indices = np.flatnonzero(self.is_visible[ids])
        ids = ids[visible_indices]
        offsets = np.searchsorted(visible_indices, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.surfaces.take(ids)), pa.scalar(b"")
        )


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model. The library does not expose the model type, but n-best encoding is unigram-only."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True
    return False
