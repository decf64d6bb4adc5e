"""In-memory structures that tasks use for the suffix-tree language model: tokens and the context tree.

A symbol is the 64-bit hash of a token. A (symbol, node) pair is keyed by the sum of the two.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from earmark.llm.packed import sum_by_key, serialize_table, deserialize_table

ROOT = 0
# End-of-text token. It cannot collide with a word, since words are lowercased.
_END = "END"
# Conventional minimum count for a G-test cell; rarer symbols are pooled into one cell.
_CELL_COUNT = 5


@dataclass(frozen=True)
class Tokens:
    """Concatenated texts of ``lengths`` tokens each, dictionary-encoded as ``codes`` into a symbol ``alphabet``."""

    alphabet: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize on ASCII whitespace, lowercasing A-Z and appending an end token to each text."""
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), _END, " "
        )
        tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        alphabet = np.fromiter(
            map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
        ).view(np.int64)
        return cls(
            alphabet, encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
        )

    @classmethod
    def from_bytes(cls, alphabet: bytes, payload: bytes) -> "Tokens":
        text_idx, codes = deserialize_table(payload)
        return cls(np.frombuffer(alphabet, np.int64), codes, np.bincount(text_idx))

    def to_bytes(self) -> tuple[bytes, bytes]:
        return self.alphabet.tobytes(), serialize_table(
            np.stack([self.text_numbers(), self.codes], dtype=np.int64)
        )

    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    def symbols_at(self, positions: np.ndarray | slice) -> np.ndarray:
        return self.alphabet[self.codes[positions]]

    def continuing(self, mask: np.ndarray) -> np.ndarray:
        """Return the positions where ``mask`` is true for both a token and its predecessor in the same text."""
        is_continuation = mask & np.roll(mask, 1)
        is_continuation[np.cumsum(self.lengths) - self.lengths] = False
        return np.flatnonzero(is_continuation)


@dataclass(frozen=True)
class ContextTree:
    """Suffix tree of frequent contexts, ordered by depth. Each node prepends one symbol to its parent's context.

    The context of a text's first word is the end symbol, and no context extends further back. So ``counts``
    at depth 1 are also the unigram counts of the frequent symbols, and the root holds the total token count.
    """

    symbols: np.ndarray
    parents: np.ndarray
    counts: np.ndarray
    depth: int

    @classmethod
    def rooted(cls, n_tokens: int) -> "ContextTree":
        return cls(np.array([0]), np.array([ROOT]), np.array([n_tokens]), 0)

    def deepened(self, children: pa.Table) -> "ContextTree":
        """Return a tree with one more level, built from (symbol, node, count) rows."""
        children = children.sort_by(
            [("count", "descending"), ("node", "ascending"), ("symbol", "ascending")]
        )
        pairs = zip((self.symbols, self.parents, self.counts), children.columns)
        return ContextTree(
            *(np.concatenate([old, new.to_numpy()]) for old, new in pairs),
            self.depth + 1
        )

    def child(self, nodes: np.ndarray | int, symbols: np.ndarray) -> np.ndarray:
        """Look up the child for each (node, symbol) pair, returning ``ROOT`` where there is none."""
        children = pc.index_in(
            pa.array(symbols + nodes), pa.array(self.symbols + self.parents)
        )
        return children.fill_null(ROOT).to_numpy()

    def depths(self) -> np.ndarray:
        depths = np.zeros(len(self.parents), np.int32)
        for _ in range(self.depth):
            depths[1:] = depths[self.parents[1:]] + 1
        return depths

    def last_symbols(self) -> np.ndarray:
        """Return each node's ancestor at depth 1, which is its one-symbol suffix."""
        nodes = np.arange(len(self.parents))
        for _ in range(self.depth):
            nodes = np.where(self.parents[nodes] == ROOT, nodes, self.parents[nodes])
        return nodes

    def short_form(self, symbols: np.ndarray) -> np.ndarray:
        """Replace frequent symbols with their node ids, which compress far better."""
        nodes = self.child(ROOT, symbols)
        return np.where(nodes == ROOT, symbols, nodes)

    def long_form(self, symbols: np.ndarray) -> np.ndarray:
        is_node = (symbols > ROOT) & (symbols < len(self.symbols))
        return np.where(is_node, self.symbols[symbols * is_node], symbols)

    def walk(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's longest matching context node, and the positions where a longer one could be frequent.

        A context can be frequent only if its suffix (before this token) and prefix (before the previous one) both are.
        """
        states = np.roll(self.child(ROOT, tokens.alphabet)[tokens.codes], 1)
        extensible = tokens.continuing(states != ROOT)
        for lag in range(2, self.depth + 1):
            children = self.child(
                states[extensible], tokens.symbols_at(extensible - lag)
            )
            has_child = np.zeros(len(states), bool)
            has_child[extensible] = children != ROOT
            states[extensible] = np.maximum(children, states[extensible])
            extensible = tokens.continuing(has_child)
        return states, extensible

    def extensions(self, tokens: Tokens) -> np.ndarray:
        """Return (preceding symbol, node, count) for the candidate contexts of the next level."""
        if not self.depth:
            return np.stack(
                [
                    tokens.alphabet,
                    np.full(len(tokens.alphabet), ROOT),
                    np.bincount(tokens.codes),
                ]
            )
        states, extensible = self.walk(tokens)
        return _count_symbol_node_pairs(
            tokens.alphabet,
            tokens.codes[extensible - self.depth - 1],
            states[extensible],
        )

    def transitions(self, tokens: Tokens) -> np.ndarray:
        """Return (symbol, node, count) for the tokens in their longest matching contexts."""
        return _count_symbol_node_pairs(
            tokens.alphabet, tokens.codes, self.walk(tokens)[0]
        )

    def with_suffixes(self, counts: np.ndarray) -> np.ndarray:
        """Roll up (symbol, node, count) entries for the longest contexts to include all their suffixes."""
        levels = [counts]
        for _ in range(self.depth):
            suffix_counts = levels[-1].compress(levels[-1][1] != ROOT, axis=1)
            suffix_counts[1] = self.parents[suffix_counts[1]]
            levels.append(sum_by_key(suffix_counts, 2, nearly_sorted=True))
        return sum_by_key(np.hstack(levels), 2, nearly_sorted=True)


class Counts:
    """Lookup table of counts by unique key. Missing keys have a count of 0."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self._keys = pd.Index(keys)
        self._counts = np.append(counts, 0)

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self._counts[self._keys.get_indexer(keys)]


def g_test_terms(
    labels: np.ndarray, observed: np.ndarray, expected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``labels`` and terms (1, observed, expected, log-likelihood gain) of the unpooled G-test cells."""
    is_cell = np.maximum(observed, expected) >= _CELL_COUNT
    observed = observed[is_cell]
    expected = expected[is_cell]
    return labels[..., is_cell], np.stack(
        [
            np.ones(len(observed)),
            observed,
            expected,
            observed * np.log(observed / expected),
        ]
    )


def diverges(
    counts: np.ndarray, term_sums: Sequence[np.ndarray], penalty: float
) -> np.ndarray:
    """Test whether each context diverges from its suffix, given its count and summed ``g_test_terms``."""
    n_cells, observed, expected, gain = term_sums
    pooled, pooled_expected = (
        np.maximum(counts - unpooled, 1e-9) for unpooled in (observed, expected)
    )
    return gain + pooled * np.log(pooled / pooled_expected) > penalty * np.maximum(
        n_cells, 1
    ) * np.log(counts)


def _count_symbol_node_pairs(
    alphabet: np.ndarray, codes: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    pairs, counts = np.unique(codes.astype(np.int64) << 32 | nodes, return_counts=True)
    return np.stack([alphabet[pairs >> 32], pairs & 0xFFFFFFFF, counts])
