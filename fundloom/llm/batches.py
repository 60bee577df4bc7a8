"""Shared executor-side helpers for vectorized tokenization of Arrow text batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
SLICE_BYTES = 4 << 20


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts. Text `i` has `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array, bounds: np.ndarray) -> Tokens:
        encoded = values.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )

    def where(self, mask: np.ndarray) -> Tokens:
        """Filter tokens by a boolean `mask` over the distinct values."""
        indices = np.flatnonzero(mask[self.codes])
        return Tokens(
            self.distinct, self.codes[indices], np.searchsorted(indices, self.bounds)
        )

    def counted(self) -> tuple[Tokens, np.ndarray]:
        """Return each text's unique tokens and their term frequencies."""
        vocab_size = max(len(self.distinct), 1)
        pair_keys, counts = np.unique(
            self.owners().astype(np.int64) * vocab_size + self.codes, return_counts=True
        )
        bounds = np.searchsorted(pair_keys, np.arange(len(self.bounds)) * vocab_size)
        return Tokens(self.distinct, pair_keys % vocab_size, bounds), counts

    def expanded(self, lists: pa.ListArray) -> pa.ListArray:
        """Map each token to its entry in `lists` (one per distinct token) and concatenate the entries per text."""
        token_lists = lists.take(self.codes)
        return pa.ListArray.from_arrays(
            token_lists.offsets.take(self.bounds), token_lists.values
        )


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous (start, end) ranges whose total size exceeds `max_size` by at most one item."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // max_size)) + 1
    )
    return pairwise([0, *split_points.tolist(), len(sizes)] if len(sizes) else [])


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `target_bytes` of `text` to bound a task's memory usage."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the rows of `values` between consecutive `bounds`, which must span all rows. Empty segments sum to 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return sums


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float = 0
) -> np.ndarray:
    """Look up `query_keys` in the sorted `keys`, returning the matching `values`, or `default` if not found."""
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's offset into them."""
    binary_texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary_texts.buffers()[1], np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    data = np.frombuffer(binary_texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's offset into them."""
    code_points = np.frombuffer(
        to_utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Tokens:
    """Split texts into non-empty words on the ASCII `separators`."""
    data, starts, bounds = _extract_word_bytes(texts, separators)
    return Tokens.of(_build_string_array(data, starts), bounds)


def to_normalized_word_bytes(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes of all words, ASCII-lowercased and each followed by one space.

    Also returns each word's byte offset and each text's word offset.
    """
    data, starts, bounds = _extract_word_bytes(pc.ascii_lower(texts), WHITESPACE)
    offsets = np.append(starts, len(data))
    return (
        np.insert(data, offsets[1:], ord(" ")),
        offsets + np.arange(len(offsets)),
        bounds,
    )


def split_pretokens(texts: pa.Array) -> Tokens:
    """Split texts losslessly before every space that follows a visible character.

    Tokenizers that split on whitespace never form a token across such a boundary. Characters from Unicode blocks
    containing whitespace (UTF-8 lead bytes C2 and E1 to E3) do not count as visible, which only merges two pre-tokens.
    """
    data, offsets = to_utf8_bytes(texts)
    space_indices = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (
        data[np.maximum(space_indices - lag, 0)] for lag in (1, 2, 3)
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[space_indices] = (
        (prev1 > 0x20)
        & (prev1 != 0x7F)
        & (prev2 != 0xC2)
        & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start[:-1])
    return Tokens.of(
        _build_string_array(data, starts), np.searchsorted(starts, offsets)
    )


def _extract_word_bytes(
    texts: pa.Array, separators: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes with separators removed, each word's byte offset and each text's word offset."""
    data, offsets = to_utf8_bytes(texts)
    translation_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(translation_table), bool)
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_start = after_boundary[:-1] & in_word
    return (
        data[in_word],
        np.flatnonzero(is_start[in_word]),
        np.searchsorted(np.flatnonzero(is_start), offsets),
    )


def _build_string_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
