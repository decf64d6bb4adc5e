"""A variable-order language model: a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A sufficiently frequent context is retained if its next-symbol distribution diverges from that of its suffix.
Each token is scored using the longest retained context that precedes it.

The most frequent contexts form the head of the tree, which is built level by level and shipped in task closures.
Their next-symbol counts stay in a staged table, split by symbol into routes (logical partitions), and tokens are
shuffled to those routes for scoring. All other contexts are rows of a staged branch table. Tokens that may match
a branch are looked up there first.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from earmark.limits import Limit
from earmark.llm.batches import BATCH_BYTES, run_starts, text_slices
from earmark.llm.branches import (
    MATCH_ALL_FILTER,
    CONTEXTS_SCHEMA,
    FIRST_NODE,
    Branches,
    KeyFilter,
    branch_events,
    context_key,
    descend,
    grow_branches,
    successor_table,
)
from earmark.llm.columns import text_or_empty
from earmark.llm.contexts import (
    ROOT,
    ContextTree,
    Counts,
    Tokens,
    g_test_terms,
    diverges,
)
from earmark.llm.packed import (
    PAYLOAD_SCHEMA,
    Routes,
    sum_by_key,
    sum_stream_by_key,
    pack,
    read_payload_groups,
    coalesce_tables,
    deserialize_table,
)
from earmark.llm.staging import stage
from earmark.operators.skew import salted_join

# Bytes of text per route. Bounds the counts that a task holds in memory.
ROUTE_BYTES = Limit("routeBytes", 12_000_000)
# Maximum routes in a single shuffle. Around this point, a second shuffle is cheaper than ever smaller payloads.
DIRECT_ROUTES = Limit("directRoutes", 16_384)
# Maximum contexts per level to ship in task closures; the rest are looked up through a shuffle.
HEAD_CONTEXTS = Limit("headContexts", 100_000)
# Bytes of text above which documents are scored in parts, so only one part's shuffle files are on disk at a time.
PART_BYTES = Limit("partBytes", 32_000_000)

# Capped because the model is reshuffled for every part.
_MAX_PARTS = 3
_ENTRIES_PER_BATCH = 500_000
# Log probabilities are summed in fixed point, so results do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-32
_DIVERGENCE_STAT_COLUMNS = ("successors", "cells", "observed", "expected", "gain")
# Values of ``turn``, the sort key within a route: model data, then tokens with a branch lookup, then tokens without.
_MODEL, _VISITING, _PASSING = range(3)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class _Routing:
    """Partitions by symbol. A hot symbol is salted over consecutive routes (lanes) in proportion to its frequency."""

    tree: ContextTree
    routes: Routes

    def lanes(self, symbols: np.ndarray) -> np.ndarray:
        frequencies = self.tree.counts / max(self.tree.counts[ROOT], 1)
        num_salts = np.clip(
            np.ceil(4 * self.routes.count * frequencies), 1, self.routes.count
        )
        num_salts[ROOT] = 1
        return num_salts.astype(np.int64)[self.tree.child(ROOT, symbols)]

    def send(self, table: np.ndarray, salt: np.ndarray) -> pa.RecordBatch:
        """Pack (symbol, ...) entries into payloads, routing each to one salt bucket of its symbol."""
        starts = run_starts(table[0])
        symbols = table[0, starts]
        lengths = np.diff(starts, append=table.shape[1])
        per_symbol = np.array(
            [symbols % self.routes.count, self.lanes(symbols)], np.int32
        )
        base_route, num_salts = np.repeat(per_symbol, lengths, axis=1)
        return self.routes.send(
            table, (base_route + salt.astype(np.int32) % num_salts) % self.routes.count
        )

    def send_to_all_lanes(self, table: np.ndarray) -> Batches:
        num_salts = self.lanes(table[0])
        for chunk in np.split(
            np.arange(len(num_salts)),
            run_starts(np.cumsum(num_salts) // _ENTRIES_PER_BATCH)[1:],
        ):
            replicas = np.repeat(chunk, num_salts[chunk])
            yield self.send(table.take(replicas, axis=1), np.arange(len(replicas)))


@dataclass(frozen=True)
class States:
    """The retained contexts and the smoothing parameters of their next-symbol distributions.

    ``longest`` maps a node to its longest retained suffix. Absolute discounting subtracts ``discount`` from each
    count, and the freed probability mass, ``backoff``, follows the suffix's distribution. The root uses add-one
    smoothing over the vocabulary and the unknown symbol.
    """

    tree: ContextTree
    longest: np.ndarray
    backoff: np.ndarray
    discount: float
    vocabulary: int

    def probabilities(
        self, counts: Counts, symbols: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each token's unigram count, unigram probability and probability given its context.

        ``counts`` is keyed by ``symbol + node``.
        """
        starts = run_starts(symbols)
        unigram_counts = np.repeat(
            counts.of(symbols[starts] + ROOT), np.diff(starts, append=len(symbols))
        )
        unigram_probs = (unigram_counts + 1) / (
            self.tree.counts[ROOT] + self.vocabulary + 1
        )
        probs = np.zeros(len(symbols))
        backoff_weights = np.ones(len(symbols))
        active = np.arange(len(symbols))
        for _ in range(self.tree.depth):
            non_root = np.flatnonzero(nodes != ROOT)
            active, nodes = active[non_root], nodes[non_root]
            discounted = np.maximum(
                counts.of(symbols[active] + nodes) - self.discount, 0
            )
            probs[active] += (
                backoff_weights[active] * discounted / self.tree.counts[nodes]
            )
            backoff_weights[active] *= self.backoff[nodes]
            nodes = self.tree.parents[nodes]
        return unigram_counts, unigram_probs, probs + backoff_weights * unigram_probs


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted probabilistic suffix tree.

    ``states`` describes the head, and ``counts`` holds its staged (symbol, node, count) payloads, aggregated over
    ``routes`` routes. ``branches`` holds the other retained contexts, of up to ``max_depth`` tokens, all of which
    pass ``branch_filter``.
    """

    states: States
    counts: DataFrame
    routes: int
    branches: DataFrame
    branch_filter: KeyFilter
    max_depth: int

    @property
    def train_tokens(self) -> int:
        return int(self.states.tree.counts[ROOT])

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs`` (doc_id, text), returning ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
        training), ``base_score`` (log10 unigram probability) and ``score`` (log10 probability under the tree).

        A null or empty text consists of just the end token, and long texts are not truncated. Identical texts get
        identical scores. Rows with null or duplicate ids are scored like any other. Other columns are ignored,
        and empty input gives empty output.
        """
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        num_rows, num_ids, text_bytes = texts.selectExpr(
            "count(*)", "count(DISTINCT doc_id)", "sum(octet_length(text))"
        ).first()
        routing = _Routing(
            self.states.tree, _plan_routes(docs, text_bytes, self.routes)
        )
        if num_rows == num_ids and dict(texts.dtypes)["doc_id"] == "bigint":
            # The key is shuffled with every token, and ids compress far better than hashes.
            return self._score_in_parts(
                texts.toDF("key", "text"), text_bytes, routing
            ).withColumnRenamed("key", "doc_id")
        keyed = texts.withColumn("key", xxhash64("text"))
        scores = stage(
            self._score_in_parts(
                keyed.select("key", "text").distinct(), text_bytes, routing
            )
        )
        return salted_join(stage(keyed.drop("text")), scores, ["key"]).drop("key")

    def _score_in_parts(
        self, texts: DataFrame, text_bytes: int | None, routing: _Routing
    ) -> DataFrame:
        num_parts = min(ceil((text_bytes or 0) / PART_BYTES.of(texts)), _MAX_PARTS)
        if num_parts <= 1:
            return self._score(texts, routing)
        parts = (
            texts.filter(f"pmod(xxhash64(key), {num_parts}) = {part}")
            for part in range(num_parts)
        )
        return reduce(
            DataFrame.union, (stage(self._score(part, routing)) for part in parts)
        )

    def _score(self, texts: DataFrame, routing: _Routing) -> DataFrame:
        states = self.states
        filters = [self.branch_filter] * self.max_depth

        def replicate_counts(batches: Batches) -> Batches:
            retained = (
                table.compress(states.longest[table[1]] == table[1], axis=1)
                for table in _read_count_tables(batches)
            )
            for table in coalesce_tables(retained, _ENTRIES_PER_BATCH):
                yield from routing.send_to_all_lanes(table)

        def route_tokens(batches: Batches) -> Batches:
            for batch in text_slices(batches, BATCH_BYTES):
                tokens = Tokens.of(batch["text"])
                keys = batch["key"].to_numpy()
                nodes = states.tree.walk(tokens)[0]
                rows = tokens.text_numbers()
                branch_positions, branches, events = branch_events(
                    states.tree, tokens, nodes, filters
                )
                branch_queries = np.vstack([keys[rows[branch_positions]], events])
                yield _with_turn_column(
                    routing.routes.send(
                        branch_queries, branches % routing.routes.count
                    ),
                    _VISITING,
                )

                head_positions = np.delete(np.arange(len(nodes)), branch_positions)
                # Sorting codes with their positions in the low bits is several times faster than a stable argsort.
                order = (
                    np.sort(
                        tokens.codes[head_positions].astype(np.int64) << 32
                        | head_positions
                    )
                    & 0xFFFFFFFF
                )
                rows = rows[order]
                nodes = states.longest[nodes[order]]
                queries = np.stack([tokens.symbols_at(order), nodes, keys[rows]])
                yield _with_turn_column(
                    routing.send(queries, batch["salt"].to_numpy()[rows]), _PASSING
                )

        def route_branches(batches: Batches) -> Batches:
            for batch in batches:
                table = successor_table(batch, "branch", "key")
                yield routing.routes.send(table[1:], table[0] % routing.routes.count)

        def look_up_branches(batches: Batches) -> Batches:
            for skips_lookup, group in groupby(
                _split_by_turn(batches),
                lambda batch: batch["turn"][0].as_py() == _PASSING,
            ):
                if skips_lookup:
                    yield from (
                        _with_turn_column(payloads, _PASSING)
                        for payloads in routing.routes.forward(group)
                    )
                    continue
                for queries in coalesce_tables(
                    _weighted_queries(states, group), _ENTRIES_PER_BATCH
                ):
                    queries = queries.take(np.argsort(queries[0]), axis=1)
                    yield _with_turn_column(
                        routing.send(queries, context_key(queries[2], 0)), _VISITING
                    )

        def score_tokens(batches: Batches) -> Batches:
            for sums in coalesce_tables(
                _partial_scores(states, batches), _ENTRIES_PER_BATCH
            ):
                sums = sum_by_key(sums, 1)
                # Adding the quotient avoids skew when ids share a common stride.
                yield routing.routes.send(
                    sums, (sums[0] // 251 + sums[0]) % routing.routes.count
                )

        def aggregate_scores(batches: Batches) -> Batches:
            for _, tables in read_payload_groups(batches, "route"):
                key, num_tokens, num_unknown, base_cost, cost = sum_stream_by_key(
                    tables, 1
                )
                columns = [
                    key,
                    num_tokens,
                    num_tokens - num_unknown,
                    base_cost * -_FIXED_POINT_UNIT,
                    cost * -_FIXED_POINT_UNIT,
                ]
                yield pa.record_batch(
                    columns, ["key", "n_tokens", "n_known", "base_score", "score"]
                )

        def copartition(model: DataFrame, tokens: DataFrame) -> DataFrame:
            return routing.routes.deliver(
                model.selectExpr("*", f"{_MODEL}L AS turn").union(tokens), "turn"
            )

        routed = texts.withColumn("salt", F.hash("key")).mapInArrow(
            route_tokens, f"{PAYLOAD_SCHEMA}, turn long"
        )
        queries = copartition(
            self.branches.mapInArrow(route_branches, PAYLOAD_SCHEMA), routed
        ).mapInArrow(look_up_branches, routed.schema)
        partial_scores = copartition(
            self.counts.mapInArrow(replicate_counts, PAYLOAD_SCHEMA), queries
        ).mapInArrow(score_tokens, PAYLOAD_SCHEMA)
        output_schema = (
            "key long, n_tokens long, n_known long, base_score double, score double"
        )
        return routing.routes.deliver(partial_scores).mapInArrow(
            aggregate_scores, output_schema
        )


def fit_suffix_tree(
    docs: DataFrame,
    *,
    max_depth: int = 3,
    min_count: int = 20,
    penalty: float = 0.5,
    discount: float = 0.9,
) -> SuffixTreeModel:
    """Fit a model on the full texts of ``docs`` (text). Null texts count as empty, and rows are not deduplicated.

    Every context of up to ``max_depth`` tokens that occurs at least ``min_count`` times is a candidate, regardless
    of corpus size. It is retained, along with its suffixes, if its count times its divergence from its suffix
    exceeds ``penalty * log(count)`` per cell of the test; 0.5 corresponds to the Bayesian information
    criterion. A model fitted on empty input has only the unknown symbol and scores every text as 0.
    """
    if max_depth < 1 or penalty < 0 or not 0 < discount <= 1:
        raise ValueError(
            "need max_depth >= 1, penalty >= 0, and discount above 0 and at most 1"
        )
    # Every level needs a pass over the tokens, so tokenize and hash the texts once and stage the result.
    texts = docs.select(text_or_empty().alias("text"))
    blocks = stage(
        texts.mapInArrow(_tokenise, "alphabet binary, parcel binary, text_bytes long")
    )
    routes = _plan_routes(docs, blocks.selectExpr("sum(text_bytes)").first()[0])

    vocabulary = stage(
        _count_contexts(blocks, _Routing(ContextTree.rooted(0), routes), 1)
    )
    vocabulary_size, num_tokens = vocabulary.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    min_head_count = max(min_count, ceil(num_tokens / HEAD_CONTEXTS.of(docs)))
    level = vocabulary.filter(f"count >= {min_head_count}").toArrow()
    tree = ContextTree.rooted(num_tokens).deepened(level)
    while len(level) and tree.depth < max_depth:
        level = _count_contexts(
            blocks, _Routing(tree, routes), min_head_count
        ).toArrow()
        tree = tree.deepened(level)

    def aggregate_counts(batches: Batches) -> Batches:
        for (route,), tables in read_payload_groups(batches, "route"):
            table = tree.with_suffixes(sum_stream_by_key(tables, 2))
            yield pack(table, np.full(table.shape[1], route))

    branch_symbols = vocabulary.filter(
        f"count >= {min_count} AND count < {min_head_count}"
    )
    filters = _candidate_filters(
        blocks, branch_symbols, _Routing(tree, routes), max_depth, min_count
    )
    candidates = stage(
        _branch_contexts(blocks, _Routing(tree, routes), filters, min_count, penalty)
    )
    counts = stage(
        _partial_counts(blocks, _Routing(tree, routes), tree.transitions).mapInArrow(
            aggregate_counts, PAYLOAD_SCHEMA
        )
    )
    retained = stage(
        _retained_by_branches(candidates, counts, _Routing(tree, routes), penalty)
    )
    branches = stage(
        candidates.join(retained, "node", "semi").select(
            "branch", "key", "successors", "seen"
        )
    )

    stats = _divergence_stats(counts, tree)
    backoff = discount * stats["successors"] / np.maximum(tree.counts, 1)
    is_retained = diverges(
        np.maximum(tree.counts, 1),
        [stats[name] for name in _DIVERGENCE_STAT_COLUMNS[1:]],
        penalty,
    )
    is_retained[
        retained.filter(f"node < {FIRST_NODE}").toArrow()["node"].to_numpy()
    ] = True
    states = States(
        tree, _longest_retained(tree, is_retained), backoff, discount, vocabulary_size
    )
    return SuffixTreeModel(
        states, counts, routes.count, branches, KeyFilter.of(branches), max_depth
    )


def _with_turn_column(payloads: pa.RecordBatch, turn: int) -> pa.RecordBatch:
    return payloads.append_column("turn", pa.repeat(turn, len(payloads)))


def _split_by_turn(batches: Batches) -> Batches:
    """Split batches so that each has a single ``turn`` value."""
    for batch in batches:
        yield from (
            batch[start:end]
            for start, end in pairwise(
                [*run_starts(batch["turn"].to_numpy()), len(batch)]
            )
        )


def _shuffle_in_order(routes: Routes, *payload_dfs: DataFrame) -> DataFrame:
    """Shuffle payloads to their routes, ordered by ``turn``: the 0-based position of their source DataFrame."""
    tagged_dfs = (
        df.withColumn("turn", lit(turn).cast("long"))
        for turn, df in enumerate(payload_dfs)
    )
    return routes.deliver(reduce(DataFrame.union, tagged_dfs), "turn")


def _plan_routes(
    docs: DataFrame, text_bytes: int | None, min_routes: int = 1
) -> Routes:
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return Routes(
        max(ceil((text_bytes or 0) / ROUTE_BYTES.of(docs)), parallelism, min_routes),
        DIRECT_ROUTES.of(docs),
    )


def _tokenise(batches: Batches) -> Batches:
    for batch in text_slices(batches, BATCH_BYTES):
        alphabet, payload = Tokens.of(batch["text"]).to_bytes()
        yield pa.record_batch(
            {"alphabet": [alphabet], "parcel": [payload], "text_bytes": [batch.nbytes]}
        )


def _deserialize_tokens(blocks: Batches) -> Iterator[Tokens]:
    for batch in blocks:
        for alphabet, payload in zip(batch["alphabet"], batch["parcel"]):
            yield Tokens.from_bytes(alphabet.as_py(), payload.as_py())


def _read_count_tables(batches: Batches) -> Iterator[np.ndarray]:
    """Deserialize staged counts one payload at a time. A symbol's counts for a context and its suffixes share one."""
    return (
        deserialize_table(payload.as_py())
        for batch in batches
        for payload in batch["parcel"]
    )


def _partial_counts(
    blocks: DataFrame, routing: _Routing, count_fn: Callable[[Tokens], np.ndarray]
) -> DataFrame:
    """Compute partial counts (symbol, node, count) and shuffle them to their routes as payloads.

    Salting by the context's last symbol puts a context in the same salt bucket as all its suffixes except the root.
    """
    last_symbol = routing.tree.last_symbols()

    def count_per_block(batches: Batches) -> Batches:
        for table in map(count_fn, _deserialize_tokens(batches)):
            yield routing.send(table, last_symbol[table[1]])

    return routing.routes.deliver(
        blocks.select("alphabet", "parcel").mapInArrow(count_per_block, PAYLOAD_SCHEMA)
    )


def _count_contexts(blocks: DataFrame, routing: _Routing, min_count: int) -> DataFrame:
    """Count the contexts of the tree's next level, keeping those that occur at least ``min_count`` times."""

    def select_frequent(batches: Batches) -> Batches:
        for _, tables in read_payload_groups(batches, "route"):
            table = sum_stream_by_key(tables, 2)
            yield pa.record_batch(
                list(table.compress(table[2] >= min_count, axis=1)),
                ["symbol", "node", "count"],
            )

    return _partial_counts(blocks, routing, routing.tree.extensions).mapInArrow(
        select_frequent, "symbol long, node long, count long"
    )


def _candidate_filters(
    blocks: DataFrame,
    branch_symbols: DataFrame,
    routing: _Routing,
    max_depth: int,
    min_count: int,
) -> list[KeyFilter]:
    """Build one filter per depth that accepts every context outside the head occurring at least ``min_count`` times.

    Most contexts are rarer, and counting their keys is far cheaper than shuffling their tokens. The last depth
    is not pre-counted because so few tokens reach it. ``branch_symbols`` holds the symbols accepted at depth 1.
    """
    tree, routes = routing.tree, routing.routes

    def to_context_keys(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "key": context_key(
                        np.full(len(batch), ROOT), batch["symbol"].to_numpy()
                    )
                }
            )

    def count_keys(batches: Batches) -> Batches:
        for tokens in _deserialize_tokens(batches):
            *_, (_, keys) = descend(
                tree, tokens, tree.walk(tokens)[0], [*filters, MATCH_ALL_FILTER]
            )
            table = np.stack(np.unique(keys, return_counts=True))
            yield routes.send(table, table[0] % routes.count)

    def select_frequent(batches: Batches) -> Batches:
        for _, tables in read_payload_groups(batches, "route"):
            keys, counts = sum_stream_by_key(tables, 1)
            yield pa.record_batch({"key": keys[counts >= min_count]})

    filters = [
        KeyFilter.of(stage(branch_symbols.mapInArrow(to_context_keys, "key long")))
    ]
    while len(filters) < max_depth - 1:
        key_counts = routes.deliver(
            blocks.select("alphabet", "parcel").mapInArrow(count_keys, PAYLOAD_SCHEMA)
        )
        filters.append(
            KeyFilter.of(stage(key_counts.mapInArrow(select_frequent, "key long")))
        )
    return [*filters, MATCH_ALL_FILTER][:max_depth]


def _branch_contexts(
    blocks: DataFrame,
    routing: _Routing,
    filters: list[KeyFilter],
    min_count: int,
    penalty: float,
) -> DataFrame:
    """Return all contexts outside the head that occur at least ``min_count`` times."""
    tree, routes = routing.tree, routing.routes

    def route_events(batches: Batches) -> Batches:
        for tokens in _deserialize_tokens(batches):
            _, branches, events = branch_events(
                tree, tokens, tree.walk(tokens)[0], filters
            )
            yield routes.send(events, branches % routes.count)

    def build_branches(batches: Batches) -> Batches:
        for (route,), tables in read_payload_groups(batches, "route"):
            yield from grow_branches(np.hstack(list(tables)), route, min_count, penalty)

    return routes.deliver(
        blocks.select("alphabet", "parcel").mapInArrow(route_events, PAYLOAD_SCHEMA)
    ).mapInArrow(build_branches, CONTEXTS_SCHEMA)


def _retained_by_branches(
    candidates: DataFrame, counts: DataFrame, routing: _Routing, penalty: float
) -> DataFrame:
    """Return the ``node`` of every diverging candidate and of its suffixes, down to its longest suffix in the head.

    To test the first context of a branch, its counts are shuffled to the salt buckets holding its suffix's counts.
    """
    tree = routing.tree
    last_symbol = routing.tree.last_symbols()
    stat_columns = _DIVERGENCE_STAT_COLUMNS[1:]

    def route_branch_counts(batches: Batches) -> Batches:
        tables = (
            successor_table(batch, "suffix", "node", "count") for batch in batches
        )
        for suffixes, nodes, totals, symbols, observed in coalesce_tables(
            tables, _ENTRIES_PER_BATCH
        ):
            table = np.stack(
                [tree.long_form(symbols), suffixes, nodes, totals, observed]
            )
            table = table.take(np.argsort(table[0] + table[1]), axis=1)
            yield routing.send(
                table, np.where(table[1] == ROOT, table[2], last_symbol[table[1]])
            )

    def compute_partial_stats(batches: Batches) -> Batches:
        for (_, turn), tables in read_payload_groups(batches, "route", "turn"):
            if not turn:
                head_counts = _counts_by_symbol_and_node(tables)
                continue
            for symbols, suffixes, nodes, totals, observed in tables:
                expected = _expected_counts(
                    tree, symbols, suffixes, head_counts.of(symbols + suffixes), totals
                )
                labels, terms = g_test_terms(
                    np.stack([nodes, totals]), observed, expected
                )
                yield pa.record_batch(
                    [*labels, *terms], ["node", "count", *stat_columns]
                )

    def select_diverging(batches: Batches) -> Batches:
        for batch in batches:
            sums = [batch[name].to_numpy() for name in stat_columns]
            yield batch.select(["node"]).filter(
                diverges(batch["count"].to_numpy(), sums, penalty)
            )

    branch_roots = candidates.filter("size(path) = 2").selectExpr(
        "path[0] AS suffix", "node", "count", "successors", "seen"
    )
    head_payloads = counts.mapInArrow(routing.routes.forward, PAYLOAD_SCHEMA)
    copartitioned = _shuffle_in_order(
        routing.routes,
        head_payloads,
        branch_roots.mapInArrow(route_branch_counts, PAYLOAD_SCHEMA),
    )
    partial_stats = copartitioned.mapInArrow(
        compute_partial_stats,
        ", ".join(
            ["node long, count long", *(f"{name} double" for name in stat_columns)]
        ),
    )
    sums = partial_stats.groupBy("node", "count").agg(
        *(F.sum(name).alias(name) for name in stat_columns)
    )
    diverging = candidates.join(
        stage(sums.mapInArrow(select_diverging, "node long")), "node", "semi"
    )
    return (
        diverging.unionByName(candidates.filter("diverges"))
        .selectExpr("explode(path) AS node")
        .distinct()
    )


def _counts_by_symbol_and_node(tables: Iterator[np.ndarray]) -> Counts:
    """Aggregate (symbol, node, count) entries into counts keyed by ``symbol + node``."""
    return Counts(
        *sum_stream_by_key(
            (np.stack([table[0] + table[1], table[2]]) for table in tables), 1
        )
    )


def _expected_counts(
    tree: ContextTree,
    symbols: np.ndarray,
    suffixes: np.ndarray,
    suffix_counts: np.ndarray,
    totals: np.ndarray,
) -> np.ndarray:
    """Return each symbol's expected count after a context seen ``totals`` times, under its suffix's distribution."""
    symbol_nodes = tree.child(ROOT, symbols)
    # A salt bucket holds only part of a frequent symbol's root count, so take the total from the tree.
    suffix_counts = np.where(
        (suffixes == ROOT) & (symbol_nodes != ROOT),
        tree.counts[symbol_nodes],
        suffix_counts,
    )
    return suffix_counts * (totals / tree.counts[suffixes])


def _divergence_stats(counts: DataFrame, tree: ContextTree) -> dict[str, np.ndarray]:
    """Compute each node's number of distinct successors and its G-test sums against its suffix."""

    def compute_partial_stats(batches: Batches) -> Batches:
        sums = np.zeros((len(_DIVERGENCE_STAT_COLUMNS), len(tree.counts)))
        for symbols, nodes, observed in _read_count_tables(batches):
            suffixes = tree.parents[nodes]
            suffix_counts = observed[
                np.searchsorted(symbols + nodes, symbols + suffixes)
            ]
            sums[0] += np.bincount(nodes, minlength=len(tree.counts))
            cell_nodes, terms = g_test_terms(
                nodes,
                observed,
                _expected_counts(
                    tree, symbols, suffixes, suffix_counts, tree.counts[nodes]
                ),
            )
            for total, term in zip(sums[1:], terms):
                np.add.at(total, cell_nodes, term)
        present_nodes = np.flatnonzero(sums[0])
        yield pa.record_batch(
            [present_nodes, *sums.take(present_nodes, axis=1)],
            ["node", *_DIVERGENCE_STAT_COLUMNS],
        )

    partial_stats = counts.mapInArrow(
        compute_partial_stats,
        ", ".join(
            ["node long", *(f"{name} double" for name in _DIVERGENCE_STAT_COLUMNS)]
        ),
    )
    totals = (
        partial_stats.groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in _DIVERGENCE_STAT_COLUMNS))
        .toArrow()
    )
    nodes = totals["node"].to_numpy()
    return {
        name: np.bincount(nodes, totals[name].to_numpy(), len(tree.counts))
        for name in _DIVERGENCE_STAT_COLUMNS
    }


def _longest_retained(tree: ContextTree, is_retained: np.ndarray) -> np.ndarray:
    longest = np.arange(len(is_retained))
    for _ in range(tree.depth):
        is_retained[tree.parents[is_retained]] = True
    for _ in range(tree.depth):
        longest = np.where(is_retained[longest], longest, tree.parents[longest])
    return longest


def _weighted_queries(states: States, batches: Batches) -> Iterator[np.ndarray]:
    """Yield queries of (symbol, head state, key, both ``Branches.weights`` bit-cast to int64).

    Within a route, the branches must precede the tokens.
    """
    branches_by_route = {}
    for (route, turn), tables in read_payload_groups(batches, "route", "turn"):
        if not turn:
            branches_by_route = {route: Branches.of(np.hstack(list(tables)))}
            continue
        for table in tables:
            keys, events = table[0], table[1:]
            if route in branches_by_route:
                weights = branches_by_route[route].weights(events, states.discount)
            else:
                weights = np.repeat([[0.0], [1.0]], len(keys), axis=1)
            yield np.vstack(
                [
                    states.tree.long_form(events[0]),
                    states.longest[events[1]],
                    keys,
                    weights.view(np.int64),
                ]
            )


def _partial_scores(states: States, batches: Batches) -> Iterator[np.ndarray]:
    """Yield partial sums of (key, token count, unknown token count, both scores negated and in fixed point).

    Within a route, the counts must precede the queries.
    """
    counts_by_route = {}
    empty_counts = Counts(*np.zeros((2, 0), np.int64))
    for (route, turn), tables in read_payload_groups(batches, "route", "turn"):
        if not turn:
            counts_by_route = {route: _counts_by_symbol_and_node(tables)}
            continue
        for symbols, nodes, keys, *weights in tables:
            unigram_counts, unigram_probs, context_probs = states.probabilities(
                counts_by_route.get(route, empty_counts), symbols, nodes
            )
            if weights:
                branch_probs, backoff_weights = (
                    bits.view(np.float64) for bits in weights
                )
                context_probs = branch_probs + backoff_weights * context_probs
            costs = (
                np.rint(np.log10(probs) / -_FIXED_POINT_UNIT).astype(np.int64)
                for probs in (unigram_probs, context_probs)
            )
            yield sum_by_key(
                np.stack([keys, np.ones_like(keys), unigram_counts == 0, *costs]), 1
            )
