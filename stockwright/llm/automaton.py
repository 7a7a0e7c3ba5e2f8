"""A generalised suffix automaton over the words of benchmark items.

It recognises every contiguous word sequence in any item (Blumer et al., "Complete inverted files for efficient text
retrieval and analysis", 1987). A window is a fixed-length word n-gram from an item, or the entire item if it is
shorter. Each state contains at most one window, so state ids also serve as window ids.
"""

from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from stockwright.llm.arrays import (
    distinct,
    bounds_to_row_indices,
    concat_ranges,
    vectorized_scan,
)
from stockwright.llm.words import Words

_ROOT_STATE = 0

AUTOMATON_SCHEMA = (
    "vocabulary array<binary>, item_ids array<string>, edges array<bigint>, targets array<int>, links array<int>, "
    "lengths array<int>, windows array<int>, holders array<bigint>"
)


@dataclass(frozen=True)
class Automaton:
    """A suffix automaton stored as flat arrays, serializable as a single row.

    ``edges`` stores ``state << 32 | word``. ``holders`` is a sorted inverted index of ``window << 32 | item``.
    ``windows`` maps each state to the nearest window on its suffix link chain, including itself, or to the root
    if there is none.
    """

    vocabulary: pa.Array
    item_ids: pa.Array
    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    windows: np.ndarray
    holders: np.ndarray

    @classmethod
    def of_items(cls, items: Words, item_ids: pa.Array, window: int) -> "Automaton":
        builder = _AutomatonBuilder()
        prefixes = [
            state
            for words in np.split(items.ids, items.bounds[1:-1])
            for state in builder.add(words.tolist())
        ]
        prefixes, links, lengths = (
            np.array(part, np.int64)
            for part in (prefixes, builder.links, builder.lengths)
        )

        item_indices = bounds_to_row_indices(items.bounds)
        item_sizes = np.diff(items.bounds)
        is_window_end = (
            lengths[prefixes] >= np.minimum(item_sizes, window)[item_indices]
        )
        has_window = (lengths[links] < window) & (window <= lengths)
        has_window[prefixes[is_window_end & (item_sizes < window)[item_indices]]] = True
        windows = np.where(has_window, np.arange(len(links)), links)
        while (windows[windows] != windows).any():
            windows = windows[windows]

        edges = [
            state << 32 | word
            for state, transitions in enumerate(builder.moves)
            for word in transitions
        ]
        return cls(
            vocabulary=items.vocabulary.cast(pa.binary()),
            item_ids=item_ids,
            edges=np.array(edges, np.int64),
            targets=np.array(
                [
                    target
                    for transitions in builder.moves
                    for target in transitions.values()
                ],
                np.int32,
            ),
            links=links.astype(np.int32),
            lengths=lengths.astype(np.int32),
            windows=windows.astype(np.int32),
            holders=distinct(
                windows[prefixes[is_window_end]] << 32 | item_indices[is_window_end]
            ),
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> "Automaton":
        vocabulary, item_ids, *numeric_arrays = (
            row[field.name][0].values for field in fields(cls)
        )
        # Copy the slices, since pickling an Arrow slice serializes its entire underlying buffer.
        vocabulary = pa.concat_arrays([vocabulary])
        item_ids = pa.concat_arrays([item_ids])
        return cls(
            vocabulary, item_ids, *(values.to_numpy() for values in numeric_arrays)
        )

    def to_row(self) -> pa.Table:
        columns = {field.name: getattr(self, field.name) for field in fields(self)}
        return pa.table(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in columns.items()
            }
        )

    def stream(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest benchmark match ending at each word."""
        vocab_indices = (
            pc.index_in(text.vocabulary, self.vocabulary.cast(pa.large_binary()))
            .fill_null(-1)
            .to_numpy()
        )
        word_ids = vocab_indices[text.ids]
        is_continuation = np.append(False, word_ids >= 0)
        is_continuation[text.bounds] = False
        positions = np.flatnonzero(word_ids >= 0)
        word_ids, is_continuation = word_ids[positions], is_continuation[positions]

        def step(previous: np.ndarray, indices: np.ndarray) -> np.ndarray:
            current = previous * is_continuation[indices, None]
            states, lengths = current.T
            pending = np.arange(len(indices))
            while len(pending):
                edge_ids = self._edge_index.get_indexer(
                    states[pending] << 32 | word_ids[indices[pending]]
                )
                advanced = pending[edge_ids >= 0]
                pending = pending[edge_ids < 0]
                states[advanced] = self.targets[edge_ids[edge_ids >= 0]]
                lengths[advanced] += 1
                states[pending] = self.links[states[pending]]
                lengths[pending] = self.lengths[states[pending]]
            return current

        matches = np.zeros((2, len(text)), np.int64)
        matches[:, positions] = vectorized_scan(
            step, np.array([_ROOT_STATE, 0]), len(positions), lane=16
        ).T
        return matches[0], matches[1]

    def occurrences(
        self, states: np.ndarray, match_lengths: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-word position and window id of every window occurrence in the output of ``stream``."""
        positions = np.flatnonzero(self.windows[states])
        window_ids = self.windows[states[positions]]
        occurrences = [np.empty((2, 0), np.int64)]
        while len(positions):
            is_complete = (
                np.minimum(self.lengths[window_ids], window) <= match_lengths[positions]
            )
            occurrences.append(
                np.stack([positions[is_complete], window_ids[is_complete]])
            )
            window_ids = self.windows[self.links[window_ids]]
            positions = positions[window_ids != _ROOT_STATE]
            window_ids = window_ids[window_ids != _ROOT_STATE]
        positions, window_ids = np.hstack(occurrences)
        return positions, window_ids

    def items(
        self, text_indices: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Map ``(text index, window id)`` pairs to distinct ``(text index, item id)`` pairs, sorted by text index."""
        text_indices, window_ids = np.divmod(
            distinct(text_indices << 32 | window_ids), 1 << 32
        )
        starts, ends = np.searchsorted(
            self.holders, [window_ids << 32, (window_ids + 1) << 32]
        )
        item_indices = self.holders[concat_ranges(starts, ends - starts)] % (1 << 32)
        text_indices, item_indices = np.divmod(
            distinct(np.repeat(text_indices, ends - starts) << 32 | item_indices),
            1 << 32,
        )
        return text_indices, self.item_ids.take(item_indices)

    @cached_property
    def _edge_index(self) -> pd.Index:
        return pd.Index(self.edges)


class _AutomatonBuilder:
    """Builds a suffix automaton with the online algorithm, one word at a time."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [_ROOT_STATE]
        self.lengths = [0]

    def add(self, words: list[int]) -> list[int]:
        """Add an item and return the state of each of its prefixes."""
        states = [_ROOT_STATE]
        for word in words:
            states.append(self._extend(states[-1], word))
        return states[1:]

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._exact_target(last, word)
        new_state = self._state({}, _ROOT_STATE, self.lengths[last] + 1)
        while word not in self.moves[last]:
            self.moves[last][word] = new_state
            if last == _ROOT_STATE:
                return new_state
            last = self.links[last]
        self.links[new_state] = self._exact_target(last, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._state(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1
