"""Fuzzy term matching by intersecting Levenshtein automata (Wu and Manber 1992) with a trie of the lexicon."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from fundloom.llm.batches import (
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    lookup_sorted,
)

STEM_WILDCARD = "*"
MAX_TERM_LENGTH = 40
# Minimum term lengths for allowing one and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (4, 9)

_WORD_BATCH_SIZE = 4096
_MAX_STATES = 63
_ONE = np.uint64(1)


class Lexicon:
    """A trie of terms. A term ending in `*` is a stem, which matches words by exact prefix."""

    def __init__(self, terms: Sequence[str]):
        stripped_terms = [term.removesuffix(STEM_WILDCARD) for term in terms]
        if not all(0 < len(stripped) <= MAX_TERM_LENGTH for stripped in stripped_terms):
            raise ValueError(f"A term must have 1 to {MAX_TERM_LENGTH} characters.")
        prefixes = {
            stripped[:end]
            for stripped in stripped_terms
            for end in range(1, len(stripped) + 1)
        }
        paths = ["", *sorted(prefixes, key=lambda path: (len(path), path))]
        node_by_path = {path: node for node, path in enumerate(paths)}

        letters = np.array([ord(path[-1]) for path in paths[1:]], np.int64)
        self.alphabet = np.unique(letters)
        self.letter = np.append(0, np.searchsorted(self.alphabet, letters))
        self.n_children = np.bincount(
            np.array([node_by_path[path[:-1]] for path in paths[1:]], int),
            minlength=len(paths),
        )
        self.first_child = 1 + lengths_to_offsets(self.n_children)[:-1]
        self.word, self.stem = np.full((2, len(paths)), -1)
        self.most_edits = np.zeros(len(paths), int)
        for term_id, (term, stripped) in enumerate(zip(terms, stripped_terms)):
            (self.word if term == stripped else self.stem)[
                node_by_path[stripped]
            ] = term_id
            path_nodes = [
                node_by_path[stripped[:end]] for end in range(len(stripped) + 1)
            ]
            np.maximum.at(
                self.most_edits,
                path_nodes,
                max_edit_distance(len(term)) if term == stripped else 0,
            )

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's best-matching term (-1 if none) and its edit distance.

        Matches are ranked by fewest edits, then longest term, then whole words before stems, then last alphabetically.
        """
        term_ids = np.full(len(words), -1)
        distances = np.full(len(words), len(EDIT_LENGTH_THRESHOLDS))
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            chunk = slice(start, start + _WORD_BATCH_SIZE)
            self._intersect(words[chunk], term_ids[chunk], distances[chunk])
        return term_ids, distances

    def _intersect(
        self, words: pa.Array, term_ids: np.ndarray, distances: np.ndarray
    ) -> None:
        """Traverse the trie breadth-first with all words' automata, updating `term_ids` and `distances` in place.

        A branch is pruned for a word once its automaton has no active state. Bit i of `states[e]` is set if the
        current path is within e edits of the word's first i characters.
        """
        code_points, offsets = to_code_points(words)
        # Trie paths are too short to reach a state beyond the 63rd, so longer words can safely be truncated.
        lengths = np.minimum(np.diff(offsets), _MAX_STATES - 1)
        letter_ids = lookup_sorted(
            self.alphabet,
            np.arange(len(self.alphabet)),
            code_points[concat_ranges(offsets[:-1], lengths)],
            -1,
        )
        positions = concat_ranges(np.ones(len(words), int), lengths).astype(np.uint64)
        match_masks = np.zeros((len(words), len(self.alphabet) + 1), np.uint64)
        np.add.at(
            match_masks,
            (np.repeat(np.arange(len(words)), lengths), letter_ids),
            _ONE << positions,
        )
        accept_masks = _ONE << lengths.astype(np.uint64)

        word_ids = np.arange(len(words))
        nodes = np.zeros(len(words), int)
        states = [
            np.full(len(words), (2 << n_edits) - 1, np.uint64)
            for n_edits in range(self.most_edits[0] + 1)
        ]
        depth = 0
        while len(word_ids):
            fanout = self.n_children[nodes]
            word_ids = np.repeat(word_ids, fanout)
            nodes = concat_ranges(self.first_child[nodes], fanout)
            depth = depth + 1
            states = _advance_states(
                [np.repeat(state, fanout) for state in states],
                match_masks[word_ids, self.letter[nodes]],
            )
            active = np.flatnonzero(
                np.choose(self.most_edits[nodes], states)
                & ((accept_masks[word_ids] << _ONE) - _ONE)
            )
            word_ids, nodes, states = (
                word_ids[active],
                nodes[active],
                [state[active] for state in states],
            )

            is_stem_match = (self.stem[nodes] >= 0) & (states[0] != 0)
            term_ids[word_ids[is_stem_match]], distances[word_ids[is_stem_match]] = (
                self.stem[nodes[is_stem_match]],
                0,
            )
            terminals = np.flatnonzero(self.word[nodes] >= 0)
            for n_edits, state in enumerate(states[: max_edit_distance(depth) + 1]):
                matches = terminals[
                    (state[terminals] & accept_masks[word_ids[terminals]] != 0)
                    & (n_edits <= distances[word_ids[terminals]])
                ]
                term_ids[word_ids[matches]], distances[word_ids[matches]] = (
                    self.word[nodes[matches]],
                    n_edits,
                )


def max_edit_distance(length: int) -> int:
    """Return the maximum Levenshtein distance allowed for a term of this length."""
    return sum(length >= threshold for threshold in EDIT_LENGTH_THRESHOLDS)


def _advance_states(
    states: list[np.ndarray], match_masks: np.ndarray
) -> list[np.ndarray]:
    next_states = [(states[0] << _ONE) & match_masks]
    for lower_state, state in zip(states, states[1:]):
        next_states.append(
            (state << _ONE) & match_masks
            | lower_state
            | (lower_state | next_states[-1]) << _ONE
        )
    return next_states
