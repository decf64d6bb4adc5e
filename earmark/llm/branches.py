"""Suffix-tree contexts that are too rare to broadcast to every task.

A *branch* is a rare context whose suffix is in the broadcast tree, plus all longer contexts that end in it. Few tokens
follow any one branch, so it is built and queried entirely within one task. Symbols here use ``ContextTree.short_form``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from earmark.llm.contexts import ContextTree, Counts, Tokens, g_test_terms, diverges
from earmark.llm.packed import sum_by_key

# ``path`` lists the nodes from the broadcast suffix down to the context; ``seen`` has the counts of its ``successors``.
CONTEXTS_SCHEMA = (
    "branch long, key long, node long, count long, path array<long>, "
    "successors array<long>, seen array<long>, diverges boolean"
)
# Branch node ids start here, above all node ids of the broadcast tree.
FIRST_NODE = 1 << 32

_NO_SYMBOL = 0
# A filter has at most 2**22 64-bit words, regardless of the number of keys.
_WORD_BITS = 22


@dataclass(frozen=True)
class KeyFilter:
    """A single-hash Bloom filter. It reduces shuffle volume, and its false positives do not affect results."""

    words: np.ndarray

    @classmethod
    def of(cls, keys_df: DataFrame) -> "KeyFilter":
        words = np.zeros(
            1 << min((keys_df.count() // 4).bit_length(), _WORD_BITS), np.int64
        )
        by_word = keys_df.groupBy(
            expr(f"shiftright(key, 6) & {len(words) - 1} AS word")
        )
        nonzero_words = by_word.agg(
            expr("bit_or(shiftleft(1L, int(key & 63))) AS bits")
        ).toArrow()
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        return (
            self.words[(keys >> 6) & (len(self.words) - 1)] >> (keys & 63) & 1
        ).astype(bool)


MATCH_ALL_FILTER = KeyFilter(np.array([-1]))


def context_key(suffixes: np.ndarray, symbols: np.ndarray | int) -> np.ndarray:
    """Hash a context to 64 bits from its oldest symbol and its suffix (a broadcast node id or a context key)."""
    mixed = (suffixes * 0x2545F4914F6CDD1D + symbols).view(np.uint64)
    mixed = (mixed ^ mixed >> 32) * 0x9E3779B97F4A7C15
    return (mixed ^ mixed >> 29).view(np.int64)


def descend(
    tree: ContextTree, tokens: Tokens, nodes: np.ndarray, filters: Sequence[KeyFilter]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, yield the token positions and keys of contexts below ``nodes`` that pass its filter."""
    symbols = tree.short_form(tokens.alphabet)[tokens.codes]
    depths = tree.depths()[nodes]
    words_before = np.arange(len(nodes)) - np.repeat(
        np.cumsum(tokens.lengths) - tokens.lengths, tokens.lengths
    )
    suffixes = nodes.astype(np.int64)
    for depth, key_filter in enumerate(filters):
        positions = np.flatnonzero((depths == depth) & (words_before >= depth))
        keys = context_key(suffixes[positions], symbols[positions - depth - 1])
        matches = np.flatnonzero(key_filter.passes(keys))
        positions = positions[matches]
        keys = keys[matches]
        suffixes[positions], depths[positions] = keys, depth + 1
        yield positions, keys


def branch_events(
    tree: ContextTree, tokens: Tokens, nodes: np.ndarray, filters: Sequence[KeyFilter]
) -> tuple[np.ndarray, ...]:
    """Return the positions, branch keys and events of the tokens matched by ``descend``.

    Each event is (symbol, node, *symbols preceding the node's context, from newest to oldest).
    """
    steps = np.zeros(len(nodes), np.int32)
    for positions, _ in descend(tree, tokens, nodes, filters):
        steps[positions] += 1
    alphabet = tree.short_form(tokens.alphabet)
    positions = np.flatnonzero(steps)
    prev_positions = positions - tree.depths()[nodes[positions]] - 1
    steps = steps[positions]
    events = np.full((2 + len(filters), len(positions)), _NO_SYMBOL, np.int64)
    events[0], events[1] = alphabet[tokens.codes[positions]], nodes[positions]
    for lag, prev_symbols in enumerate(events[2:]):
        active = np.flatnonzero(lag < steps)
        prev_symbols[active] = alphabet[tokens.codes[prev_positions[active] - lag]]
    return positions, context_key(events[1], events[2]), events


def grow_branches(
    events: np.ndarray, partition_id: int, min_count: int, penalty: float
) -> Iterator[pa.RecordBatch]:
    """Yield the contexts that occur at least ``min_count`` times across all ``events`` of a partition.

    Each batch holds one tree level and follows ``CONTEXTS_SCHEMA``. The first context of a branch is not tested
    for divergence, since the counts of its suffix are stored elsewhere.
    """
    active = np.arange(events.shape[1])
    parents = events[1]
    next_node = (partition_id + 1) * FIRST_NODE
    parent_level = None
    for prev_symbols in events[2:]:
        has_symbol = prev_symbols[active] != _NO_SYMBOL
        active = active[has_symbol]
        parents = parents[has_symbol]
        keys, key_idx, counts = np.unique(
            context_key(parents, prev_symbols[active]),
            return_inverse=True,
            return_counts=True,
        )
        is_frequent = counts >= min_count
        if not is_frequent.any():
            return
        mask = is_frequent[key_idx]
        active = active[mask]
        parents = parents[mask]
        key_idx = (np.cumsum(is_frequent) - 1)[key_idx[mask]]
        keys, counts = keys[is_frequent], counts[is_frequent]
        nodes = next_node + np.arange(len(keys))
        suffixes = np.empty(len(keys), np.int64)
        suffixes[key_idx] = parents

        pairs = sum_by_key(
            np.stack([keys[key_idx], events[0, active], np.ones_like(key_idx)]), 2
        )
        context_idx = np.searchsorted(keys, pairs[0])
        if parent_level is None:
            branches = keys
            paths = np.column_stack([suffixes, nodes])
            is_divergent = np.zeros(len(keys), bool)
        else:
            parent_keys, parent_counts, parent_pairs = parent_level
            parent_idx = np.searchsorted(parent_keys, suffixes)
            branches = branches[parent_idx]
            paths = np.column_stack([paths[parent_idx], nodes])
            pair_idx = np.searchsorted(
                parent_pairs[0] + parent_pairs[1],
                parent_keys[parent_idx[context_idx]] + pairs[1],
            )
            expected = (
                parent_pairs[2, pair_idx]
                * (counts / parent_counts[parent_idx])[context_idx]
            )
            cell_labels, terms = g_test_terms(context_idx, pairs[2], expected)
            is_divergent = diverges(
                counts,
                [np.bincount(cell_labels, term, len(keys)) for term in terms],
                penalty,
            )

        order, offsets = np.argsort(context_idx, kind="stable"), np.append(
            0, np.cumsum(np.bincount(context_idx))
        )
        list_parts = [(np.arange(len(keys) + 1) * paths.shape[1], paths.ravel())]
        list_parts += [(offsets, column[order]) for column in pairs[1:]]
        columns = [
            branches,
            keys,
            nodes,
            counts,
            *(pa.ListArray.from_arrays(*parts) for parts in list_parts),
            is_divergent,
        ]
        yield pa.record_batch(
            columns, [field.split()[0] for field in CONTEXTS_SCHEMA.split(", ")]
        )
        next_node = next_node + len(keys)
        parents = keys[key_idx]
        parent_level = (keys, counts, pairs)


def successor_table(contexts: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Explode ``contexts`` into one (*columns, symbol, count) entry per successor."""
    lengths = contexts["seen"].value_lengths().to_numpy()
    repeated = (np.repeat(contexts[name].to_numpy(), lengths) for name in columns)
    return np.stack(
        [
            *repeated,
            *(contexts[name].flatten().to_numpy() for name in ("successors", "seen")),
        ]
    )


@dataclass(frozen=True)
class Branches:
    """A partition's retained contexts, indexed by ``keys``. ``seen`` maps key + symbol to its observed count."""

    keys: pd.Index
    counts: np.ndarray
    successors: np.ndarray
    seen: Counts

    @classmethod
    def of(cls, table: np.ndarray) -> "Branches":
        """Build from a non-empty table of (key, symbol, count) entries."""
        keys, symbols, counts = table
        key_idx, unique_keys = pd.factorize(keys)
        pair_counts = Counts(*sum_by_key(np.stack([keys + symbols, counts]), 1))
        return cls(
            pd.Index(unique_keys),
            np.bincount(key_idx, counts),
            np.bincount(key_idx),
            pair_counts,
        )

    def weights(self, events: np.ndarray, discount: float) -> np.ndarray:
        """Return each event's discounted probability from its retained contexts, and its node's backoff weight."""
        n_events = events.shape[1]
        probs = np.zeros(n_events)
        total_backoff = np.ones(n_events)
        active = np.arange(n_events)
        parents = events[1]
        for prev_symbols in events[2:]:
            keys = context_key(parents, prev_symbols[active])
            key_idx = self.keys.get_indexer(keys)
            retained = np.flatnonzero(key_idx >= 0)
            active = active[retained]
            key_idx = key_idx[retained]
            parents = keys[retained]
            observed = self.seen.of(parents + events[0, active])
            backoff = discount * self.successors[key_idx] / self.counts[key_idx]
            probs[active] = (
                np.maximum(observed - discount, 0) / self.counts[key_idx]
                + backoff * probs[active]
            )
            total_backoff[active] *= backoff
        return np.stack([probs, total_backoff])
