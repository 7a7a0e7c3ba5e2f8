"""Vectorised byte-pair encoding (BPE) using speculative tokenization and verification.

Greedy longest match proposes a word's tokens. They equal the BPE result if and only if all adjacent tokens are
compatible, meaning that their concatenated text encodes to the same two tokens (Berglund, Martens and van der Merwe,
"Constructing a BPE tokenization DFA", 2024). Only words with an incompatible pair fall back to the merge loop.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from stockwright.llm.arrays import flatten_bytes, bounds_to_row_indices
from stockwright.llm.pretokenizer import CHAR_TO_BYTE

_NONE = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """A vocabulary's BPE merges and a trie of its tokens. A symbol is a byte value, plus 256 at the end of a word.

    ``pairs`` holds ``left << 32 | right`` in merge order, and ``results`` holds the token that each merge produces.
    ``ranks``, ``lefts`` and ``rights`` map each token to the rank and the two inputs of the merge that produced it.
    Entry n of ``trie`` is the edge ``parent << 9 | symbol`` that leads to node n + 1.
    """

    symbol_tokens: np.ndarray
    pairs: pd.Index
    results: np.ndarray
    ranks: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    trie: pd.Index
    node_tokens: np.ndarray

    @classmethod
    def of(
        cls,
        vocab: dict[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str,
    ) -> "MergeTable":
        """Build the table. The vocabulary must cover all bytes, and each token must be produced once, before use."""
        try:
            symbol_tokens = [
                vocab[char + suffix]
                for suffix in ("", end_of_word_suffix)
                for char in CHAR_TO_BYTE
            ]
            merge_triples = [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merges
            ]
            token_symbols = {
                token: (symbol,)
                for symbol, token in reversed(list(enumerate(symbol_tokens)))
            }
            for left, right, result in merge_triples:
                token_symbols[result] = token_symbols[left] + token_symbols[right]
        except KeyError as missing:
            raise ValueError(
                f"The vocabulary lacks token {missing}, or uses it before it is made."
            ) from None
        left, right, results = np.array(merge_triples, np.int64).reshape(-1, 3).T
        if len(set(results.tolist())) < len(results):
            raise ValueError(
                "Vocabularies in which two merges make the same token are not supported."
            )
        ranks, lefts, rights = np.full((3, max(vocab.values()) + 1), _NONE)
        ranks[results], lefts[results], rights[results] = (
            np.arange(len(results)),
            left,
            right,
        )

        edges: dict[int, int] = {}
        token_nodes = np.zeros(len(ranks), np.int64)
        for token, symbols in token_symbols.items():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node << 9 | symbol, len(edges) + 1)
            token_nodes[token] = node
        node_tokens = np.full(len(edges) + 1, _NONE)
        pairs = pd.Index(left << 32 | right)
        trie = pd.Index(list(edges))
        table = cls(
            np.array(symbol_tokens),
            pairs,
            results,
            ranks,
            lefts,
            rights,
            trie,
            node_tokens,
        )
        reachable_tokens = np.flatnonzero(
            (token_nodes > 0) & table._encodes_as_itself()
        )
        node_tokens[token_nodes[reachable_tokens]] = reachable_tokens
        return table

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words. Returns the flattened token IDs and each word's bounds within them."""
        data, bounds = flatten_bytes(words)
        word_indices = bounds_to_row_indices(bounds)
        symbols = data.astype(np.int64)
        if self.symbol_tokens[0] != self.symbol_tokens[256]:
            symbols[bounds[1:] - 1] += 256

        token_at = self.propose(symbols, bounds)
        starts = np.flatnonzero(token_at != _NONE)
        pair_indices = np.flatnonzero(
            word_indices[starts[:-1]] == word_indices[starts[1:]]
        )
        is_compatible = self.compatible(
            token_at[starts[pair_indices]], token_at[starts[pair_indices + 1]]
        )
        needs_fallback = np.zeros(len(words), bool)
        needs_fallback[word_indices[starts[pair_indices[~is_compatible]]]] = True

        fallback_positions = np.flatnonzero(needs_fallback[word_indices])
        token_at[fallback_positions] = self.merge(
            self.symbol_tokens[symbols[fallback_positions]],
            word_indices[fallback_positions],
        )
        starts = np.flatnonzero(token_at != _NONE)
        return token_at[starts], np.searchsorted(starts, bounds)

    def propose(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Tokenize by greedy left-to-right longest match. Returns the token starting at each symbol, or ``_NONE``."""
        token_at = np.full(len(symbols), _NONE)
        starts, ends = _split_long_words(bounds)
        while len(starts):
            match_ends = starts.copy()
            chunk_indices = np.arange(len(starts))
            nodes = np.zeros(len(starts), np.int64)
            positions = starts
            while len(chunk_indices):
                nodes = self.trie.get_indexer(nodes << 9 | symbols[positions]) + 1
                positions = positions + 1
                matched = np.flatnonzero(self.node_tokens[nodes] != _NONE)
                token_at[starts[chunk_indices[matched]]] = self.node_tokens[
                    nodes[matched]
                ]
                match_ends[chunk_indices[matched]] = positions[matched]
                active = np.flatnonzero((nodes > 0) & (positions < ends[chunk_indices]))
                chunk_indices = chunk_indices[active]
                nodes = nodes[active]
                positions = positions[active]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        return token_at

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs for which no merge ranked below ``rank_limit`` would cross the boundary.

        The merges that produced the two tokens are undone in reverse order. Each pair of subtokens adjacent at the
        boundary must have no merge that precedes the one just undone; for equal ranks, the leftmost applies first.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        limits = np.broadcast_to(rank_limit, len(left))
        while len(pair_indices):
            would_merge = self._rank(left, right) < limits
            is_compatible[pair_indices[would_merge]] = False
            left_rank = self.ranks[left]
            right_rank = self.ranks[right]
            undo_left = left_rank > right_rank
            limits = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self.rights[left], left)
            right = np.where(undo_left, right, self.lefts[right])
            active = np.flatnonzero(~would_merge & (right != _NONE))
            pair_indices = pair_indices[active]
            limits = limits[active]
            left = left[active]
            right = right[active]
        return is_compatible

    def merge(self, tokens: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        """Apply each word's lowest-ranked merge until none is left. Returns the token starting at each symbol."""
        token_at = np.full(len(tokens), _NONE)
        positions = np.arange(len(tokens))
        tokens = tokens.copy()
        is_word_end = np.diff(word_indices, append=-1) != 0
        ranks = np.where(
            is_word_end, _NO_MERGE_RANK, self._rank(tokens, np.roll(tokens, -1))
        )
        while len(positions):
            bounds = np.append(0, np.flatnonzero(is_word_end) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks != _NO_MERGE_RANK
            token_at[positions[~is_active]] = tokens[~is_active]
            to_merge = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            tokens[to_merge], is_word_end[to_merge], is_active[to_merge + 1] = (
                self.results[ranks[to_merge]],
                is_word_end[to_merge + 1],
                False,
            )
            changed = np.zeros(len(positions), bool)
            changed[to_merge] = True
            active = np.flatnonzero(is_active)
            positions = positions[active]
            tokens = tokens[active]
            is_word_end = is_word_end[active]
            ranks = ranks[active]
            changed = changed[active]
            stale = np.flatnonzero(changed | np.roll(changed, -1))
            ranks[stale] = np.where(
                is_word_end[stale],
                _NO_MERGE_RANK,
                self._rank(tokens[stale], tokens.take(stale + 1, mode="clip")),
            )
        return token_at

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _encodes_as_itself(self) -> np.ndarray:
        """Return a mask of the tokens whose text encodes to that token. Earlier merges can make a token unreachable."""
        merged_tokens = self.results
        is_reachable = np.ones(len(self.ranks), bool)
        is_reachable[merged_tokens] = self.compatible(
            self.lefts[merged_tokens],
            self.rights[merged_tokens],
            self.ranks[merged_tokens],
        )
        while (
            newly_unreachable := is_reachable[merged_tokens]
            & ~(
                is_reachable[self.lefts[merged_tokens]]
                & is_reachable[self.rights[merged_tokens]]
            )
        ).any():
            is_reachable[merged_tokens[newly_unreachable]] = False
        return is_reachable


def _split_long_words(
    bounds: np.ndarray, max_length: int = 256
) -> tuple[np.ndarray, np.ndarray]:
    """Split long words into chunks to limit greedy matching iterations. This is safe because proposals are verified."""
    chunk_counts = -(-np.diff(bounds) // max_length)
    word_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = bounds[word_indices] + max_length * (
        np.arange(len(word_indices)) - np.searchsorted(word_indices, word_indices)
    )
    return starts, np.minimum(starts + max_length, bounds[word_indices + 1])


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of consecutive positions, starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]
