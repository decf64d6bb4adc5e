"""Tests for SimHash fingerprints, near-duplicate edges and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from earmark.llm import jobs
from earmark.llm.cells import BLOCK_ROWS, TILE, tile_cells
from earmark.llm.components import EDGES_PER_TASK, label_components
from earmark.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    simhash_classes,
)
from tests.llm import corpus
from tests.support import frame, collect_rows, settings, collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = corpus.lowercase_words(text)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            corpus.min_id_per_component(
                ids, find_near_duplicate_pairs(fingerprints, 2)
            ),
        )
    )


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark):
    base_text = corpus.make_random_text("base", 1_500)
    rows = [
        (doc_id, f"{base_text} {corpus.make_random_text(doc_id, doc_id % 5)}")
        for doc_id in range(30)
    ]
    rows += [(40, base_text.upper()), (None, base_text), *corpus.make_edge_case_rows()]
    docs_df = corpus.make_documents_df(spark, rows)
    expected = reference_duplicate_groups(rows)
    actual = collect_sorted_tuples(simhash_classes(docs_df).drop("group", "document"))
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == Counter(expected)
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 0}) > 3
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in collect_rows(deduplicated_df)) == Counter(
        [*{group_id for *_, group_id in expected}, 9008]
    )


def test_job_on_sample_documents(spark, sample_tables):
    expected = reference_duplicate_groups(
        [(doc["doc_id"], doc["text"]) for doc in corpus.read_sample_rows(sample_tables)]
    )
    expected_hex = sorted(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )
    assert (
        collect_sorted_tuples(jobs.near_duplicate_texts(spark, sample_tables))
        == expected_hex
    )


def test_empty_table(spark):
    assert collect_rows(drop_near_duplicates(corpus.make_documents_df(spark, []))) == []


@pytest.mark.parametrize(
    ("distance", "segment_bits", "block_rows"), [(2, 2, 2_048), (2, 2, 4), (3, 8, 10)]
)
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, distance, segment_bits, block_rows
):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed_fingerprints = [value - (value >> 63 << 64) for value in set(fingerprints)]
    with settings(spark, {BLOCK_ROWS: block_rows}):
        edges = collect_sorted_tuples(
            find_fingerprint_edges(
                frame(spark, "fingerprint bigint", zip(signed_fingerprints)),
                distance,
                segment_bits,
            )
        )
    actual = corpus.min_id_per_component(
        signed_fingerprints,
        [
            (signed_fingerprints.index(a), signed_fingerprints.index(b))
            for a, b in edges
        ],
    )
    assert actual == corpus.min_id_per_component(
        signed_fingerprints, find_near_duplicate_pairs(signed_fingerprints, distance)
    )


def test_skewed_cell_tiles_are_bounded_and_cover_each_candidate_pair_once(spark):
    columns = (
        "IF(id < 240, 0L, id div 3) AS cell",
        "IF(id < 160, id % 2 + 1, 0) AS clique",
        "id AS node",
    )
    members_df = spark.range(300).selectExpr(*columns)
    with settings(spark, {BLOCK_ROWS: 20}):
        rows = collect_rows(tile_cells(members_df))
    pair_counts = Counter()
    for tile in {tuple(row[name] for name in TILE) for row in rows}:
        tile_members = sorted(
            (row["node"], row["block"])
            for row in rows
            if tuple(row[name] for name in TILE) == tile
        )
        assert len(tile_members) < 60
        pair_counts.update(
            (a, b)
            for (a, block_a), (b, block_b) in combinations(tile_members, 2)
            if {block_a, block_b} == set(tile[1:])
        )
    same_cell_pairs = (
        (a, b)
        for a, b in combinations(collect_rows(members_df), 2)
        if a["cell"] == b["cell"]
    )
    assert pair_counts == {
        (a["node"], b["node"]): 1
        for a, b in same_cell_pairs
        if not a["clique"] == b["clique"] != 0
    }


def test_contracts_graph_exceeding_per_task_edge_limit(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], node) for node in nodes[101:200]),
        (nodes[250], nodes[251]),
    ]
    members_df = frame(
        spark, "node bigint, id bigint", [(node, 1_000 - node) for node in range(300)]
    )
    with settings(spark, {EDGES_PER_TASK: 70}):
        components_df = label_components(
            members_df, frame(spark, "a bigint, b bigint", edges), "id"
        )
    ids = [1_000 - node for node in range(300)]
    assert dict(collect_sorted_tuples(components_df.drop("node"))) == dict(
        zip(ids, corpus.min_id_per_component(ids, edges))
    )
