"""Batched Viterbi segmentation of words into vocabulary pieces, implemented in NumPy.

For a unigram model, the best path maximizes the sum of piece scores. BPE has no such objective, but its output is
the only path on which every adjacent pair of pieces is compatible: encoding the pair's text yields the same two
pieces. One search therefore handles both models: for BPE, edges incompatible with their predecessor are pruned.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fundloom.llm.batches import to_code_points, concat_ranges, lookup_sorted

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_DIRECTORY_BITS = 19
_CACHE_BITS = 20
_UNKNOWN_PENALTY = 10
_LONG_WORD_LENGTH = 64


class PieceLattice:
    """Viterbi search over `pieces` (text to id) and `scores` (by id). Out-of-vocabulary characters map to `unknown_id`."""

    def __init__(
        self,
        pieces: Mapping[str, int],
        scores: np.ndarray,
        unknown_id: int,
        is_bpe: bool,
    ):
        self.merges = _MergeHistory(pieces, scores) if is_bpe else None
        self.unknown = unknown_id
        self.scores = np.zeros(len(scores)) if is_bpe else scores.astype(float)
        self.scores[unknown_id] = self.scores.min() - _UNKNOWN_PENALTY

        # Index every prefix of every piece, so a substring is extended only while it can still match a piece.
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        prefix_by_hash = dict(sorted((_hash(prefix), prefix) for prefix in prefixes))
        if len(prefix_by_hash) < len(prefixes):
            raise ValueError("Two pieces of this vocabulary have the same hash.")
        reachable_pieces = self.merges.reachable if is_bpe else pieces
        self.keys = np.array([*prefix_by_hash, 2**64 - 1], np.uint64)
        self.last_character = np.array(
            [*(ord(prefix[-1]) for prefix in prefix_by_hash.values()), 2**32 - 1],
            np.uint32,
        )
        self.piece = np.array(
            [
                *(
                    reachable_pieces.get(prefix, -1)
                    for prefix in prefix_by_hash.values()
                ),
                -1,
            ]
        )
        bucket_bounds = np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << np.uint64(
            64 - _DIRECTORY_BITS
        )
        self.directory = np.searchsorted(self.keys, bucket_bounds).astype(np.int32)
        self.neighbours = np.array(
            list(
                {ord(a) << 32 | ord(b) for piece in pieces for a, b in pairwise(piece)}
            )
        )

    def segment(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece ids of all words in order, each piece's last code point, and each word's offset into both.

        Words are sorted by length and processed one character per step, so words of equal length finish together.
        """
        code_points, word_offsets = to_code_points(words)
        offsets = self._with_long_words_cut(code_points, word_offsets)
        lengths = np.diff(offsets)
        word_starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
        is_start = np.zeros(len(code_points) + 1, bool)
        is_start[offsets] = True
        # Viterbi state for the best path ending at each character: its score, its last piece and that piece's start.
        best_scores = np.full(len(code_points), -np.inf)
        last_piece, backpointers = np.zeros((2, len(code_points)), np.int64)

        # Candidate substrings that may still match a piece: start index, inclusive end index and rolling hash.
        span_starts = np.zeros(0, int)
        span_ends = np.zeros(0, int)
        hashes = np.zeros(0, np.uint64)
        for step, n_active in enumerate(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            positions = word_starts[:n_active] + step
            span_starts = np.concatenate([positions, span_starts])
            span_ends = np.concatenate([positions, span_ends])
            last_chars = code_points[span_ends]
            hashes = (
                np.concatenate([np.ones(n_active, np.uint64), hashes]) + last_chars
            ) * np.uint64(_HASH_MULTIPLIER)
            slots = self._probe(hashes)
            is_prefix = (self.keys[slots] == hashes) & (
                self.last_character[slots] == last_chars
            )
            piece_ids = np.where(is_prefix, self.piece[slots], -1)
            piece_ids[:n_active][piece_ids[:n_active] < 0] = self.unknown

            edges = np.flatnonzero(piece_ids >= 0)
            start = span_starts[edges]
            end = span_ends[edges]
            piece = piece_ids[edges]
            if self.merges:
                compatible = self.merges.stay_apart(
                    np.where(is_start[start], self.unknown, last_piece[start - 1]),
                    piece,
                )
                start = start[compatible]
                end = end[compatible]
                piece = piece[compatible]
            path_scores = (
                np.where(is_start[start], 0, best_scores[start - 1])
                + self.scores[piece]
            )
            np.maximum.at(best_scores, end, path_scores)
            is_best = path_scores == best_scores[end]
            last_piece[end[is_best]], backpointers[end[is_best]] = (
                piece[is_best],
                start[is_best],
            )

            extendable = np.flatnonzero(is_prefix & ~is_start[span_ends + 1])
            span_starts = span_starts[extendable]
            span_ends = span_ends[extendable] + 1
            hashes = hashes[extendable]

        piece_ends = _backtrack_piece_ends(backpointers, offsets)
        return (
            last_piece[piece_ends],
            code_points[piece_ends],
            np.searchsorted(piece_ends, word_offsets),
        )

    def _with_long_words_cut(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Split long words, which vectorize poorly, at every character bigram that occurs in no piece."""
        is_long = np.diff(offsets) > _LONG_WORD_LENGTH
        split_points = concat_ranges(
            offsets[:-1][is_long] + 1, np.diff(offsets)[is_long] - 1
        )
        bigrams = (
            code_points[split_points - 1].astype(np.int64) << 32
            | code_points[split_points]
        )
        return (
            np.union1d(offsets, split_points[~np.isin(bigrams, self.neighbours)])
            if len(split_points)
            else offsets
        )

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's insertion index in the sorted keys, probing linearly from the bucket of its high bits."""
        slots = self.directory[
            (hashes >> np.uint64(64 - _DIRECTORY_BITS)).view(np.int64)
        ].astype(np.int64)
        pending = np.flatnonzero(self.keys[slots] < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self.keys[slots[pending]] < hashes[pending]]
        return slots


class _MergeHistory:
    """The BPE merge sequence of each piece: each step's score, and the leftmost and rightmost symbols before it."""

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray):
        max_steps = max(map(len, pieces), default=1)
        self.score = np.full((len(scores), max_steps), -np.inf, np.float32)
        self.leftmost = np.arange(len(scores), dtype=np.int32)[:, None].repeat(
            max_steps, axis=1
        )
        self.rightmost = self.leftmost.copy()
        self.reachable: dict[str, int] = {}
        score_by_piece = {
            piece: float(scores[piece_id]) for piece, piece_id in pieces.items()
        }
        score_by_pair = {}
        for piece, piece_id in pieces.items():
            for split_idx in range(1, len(piece)):
                if piece[:split_idx] in pieces and piece[split_idx:] in pieces:
                    score_by_pair[
                        pieces[piece[:split_idx]] << 32 | pieces[piece[split_idx:]]
                    ] = score_by_piece[piece]
            symbols = list(piece)
            for step in range(len(piece) - 1):
                merge_scores = [
                    score_by_piece.get(a + b, -np.inf) for a, b in pairwise(symbols)
                ]
                if max(merge_scores) == -np.inf:
                    break
                self.score[piece_id, step] = max(merge_scores)
                self.leftmost[piece_id, step] = pieces.get(symbols[0], -1)
                self.rightmost[piece_id, step] = pieces.get(symbols[-1], -1)
                merge_idx = merge_scores.index(max(merge_scores))
                symbols[merge_idx : merge_idx + 2] = [
                    symbols[merge_idx] + symbols[merge_idx + 1]
                ]
            if len(symbols) == 1:
                self.reachable[piece] = piece_id
        self.joins = np.array(sorted(score_by_pair), np.int64)
        self.join_scores = np.array(
            [score_by_pair[pair] for pair in self.joins.tolist()], np.float32
        )
        self.cache: np.ndarray | None = None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of pairs whose text BPE encodes as exactly those two pieces. Recent results are cached."""
        if self.cache is None:
            self.cache = np.full(1 << _CACHE_BITS, -1)
        pairs = left << 32 | right
        slots = (
            pairs.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
            >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self.cache[slots]
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        if len(cache_misses):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            new_entries = new_pairs << 1 | self._replay(
                new_pairs >> 32, new_pairs & 0xFFFFFFFF
            )
            entries[cache_misses] = self.cache[slots[cache_misses]] = new_entries[
                inverse
            ]
        return np.flatnonzero(entries & 1 == 1)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges (best score first, then leftmost) and flag pairs with no cross-boundary merge."""
        is_compatible = np.ones(len(left), bool)
        active, left_step, right_step = np.arange(len(left)), *np.zeros(
            (2, len(left)), int
        )
        while len(active):
            left_idx = (left[active], left_step)
            right_idx = (right[active], right_step)
            boundary_pairs = (
                self.rightmost[left_idx].astype(np.int64) << 32
                | self.leftmost[right_idx]
            )
            boundary_score = lookup_sorted(
                self.joins, self.join_scores, boundary_pairs, -np.inf
            )
            left_score = self.score[left_idx]
            right_score = self.score[right_idx]
            is_compatible[active] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            left_step = left_step + (left_score >= right_score)
            right_step = right_step + (left_score < right_score)
            unfinished = is_compatible[active] & (
                np.maximum(left_score, right_score) > -np.inf
            )
            active = active[unfinished]
            left_step = left_step[unfinished]
            right_step = right_step[unfinished]
        return is_compatible


def _hash(text: str) -> int:
    """Compute a rolling hash. Steps are invertible, so hash and last character identify a known prefix's extension."""
    return reduce(
        lambda acc, char: (acc + ord(char)) * _HASH_MULTIPLIER % 2**64, text, 1
    )


def _backtrack_piece_ends(backpointers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Follow the backpointers of all words at once and return the index of each piece's last character."""
    is_end = np.zeros(len(backpointers), bool)
    positions = offsets[1:] - 1
    word_starts = offsets[:-1]
    while (in_bounds := positions >= word_starts).any():
        positions = positions[in_bounds]
        word_starts = word_starts[in_bounds]
        is_end[positions] = True
        positions = backpointers[positions] - 1
    return np.flatnonzero(is_end)
