"""Tests for source mixing: water-filling targets and balanced, unbiased sampling with the cube method."""

import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from earmark.llm import jobs
from earmark.llm.mixing import (
    cycled_weights,
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    named_weights,
    plan_mix,
)
from tests import brute_force
from tests.llm import corpus
from tests.support import collect_rows, collect_sorted_tuples


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    capped = {}
    while True:
        remaining_budget, remaining_weight = budget * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes.keys() - capped)
        shares = {
            source: remaining_budget * weights[source] / remaining_weight
            for source in sizes.keys() - capped
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source, share in shares.items()
            if share > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def check_mixing_plan(plan: list[dict], rows: list[tuple]) -> dict:
    """Validate a plan with cycled weights 5, 2, 1 and a 150% word budget. Return each source's absolute error from its target."""
    doc_sizes = [
        (doc_id, source, len(corpus.words(text))) for doc_id, text, source in rows
    ]
    source_sizes = Counter()
    assert Counter(
        (row["doc_id"], row["source"], row["size"]) for row in plan
    ) == Counter(doc_sizes)
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets = reference_targets(source_sizes, weights, 1.5, 2)
    errors = {}
    for source, docs in brute_force.group_rows(plan, "source").items():
        sampling_rate = targets[source] / max(source_sizes[source], 1)
        assert {doc["source_size"] for doc in docs} == {source_sizes[source]}
        assert list({doc["target"] for doc in docs}) == [pytest.approx(targets[source])]
        assert all(abs(doc["copies"] - sampling_rate) < 1 for doc in docs)
        assert abs(sum(doc["copies"] for doc in docs) - sampling_rate * len(docs)) < 2
        errors[source] = abs(
            sum(doc["copies"] * doc["size"] for doc in docs) - targets[source]
        )
        assert errors[source] <= max(doc["size"] for doc in docs) / 2 + 1e-6
    return errors


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 3 + ["Z", "é", "😀", "\uffff"]
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(5, 1)), rng.choice(sources))
        for doc_id in range(700)
    ]
    rows += [(800, "", "wordless"), *corpus.make_edge_case_rows()]
    docs_df = corpus.make_documents_df(spark, rows)
    plan, repartitioned_plan = (
        collect_rows(plan_mix(df, **jobs.MIX_OPTIONS, block_rows=20))
        for df in (docs_df, docs_df.repartition(5))
    )
    assert check_mixing_plan(plan, rows)["hot"] < 100
    assert collect_sorted_tuples(plan) == collect_sorted_tuples(repartitioned_plan)


def test_job_on_sample_documents(spark, sample_tables):
    plan = collect_rows(jobs.source_mix(spark, sample_tables))
    check_mixing_plan(
        plan,
        [
            (doc["doc_id"], doc["text"], doc["source"])
            for doc in corpus.read_sample_rows(sample_tables)
        ],
    )
    assert all(row["taken"] == row["copies"] * row["size"] for row in plan)


def test_mix_sources_repeats_and_drops_whole_rows(spark):
    docs_df = corpus.make_documents_df(
        spark,
        [
            (1, "a b", "books"),
            (1, "a b", "books"),
            (2, "c d", "spam"),
            (3, "e f", None),
        ],
    )
    mixed_df = mix_sources(docs_df, named_weights({"books": 1}), max_repeats=3)
    assert (
        mixed_df.columns == docs_df.columns
        and collect_rows(mixed_df) == collect_rows(docs_df.filter("doc_id = 1")) * 2
    )


def test_empty_table(spark):
    assert (
        collect_rows(
            mix_sources(corpus.make_documents_df(spark, []), cycled_weights(1))
        )
        == []
    )


@pytest.mark.parametrize(
    "sizes", [[90, 40, 40, 17, 9, 5, 1, 0], [50, 3, 3, 3, 3, 3, 3, 3], [7] * 8]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    sizes, probabilities, rng = (
        np.array(sizes, float),
        np.linspace(0.15, 0.9, 8),
        np.random.default_rng(0),
    )
    trials = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(3_000)]
    )
    np.testing.assert_allclose(trials @ sizes, probabilities @ sizes)
    np.testing.assert_allclose(trials.sum(axis=1), probabilities.sum())
    np.testing.assert_allclose(trials.mean(axis=0), probabilities, atol=0.035)
    assert np.count_nonzero(trials % 1, axis=1).max() <= 2


def test_landing_phase_minimizes_rounding_error():
    assert run_landing_phase(
        np.array([1, 0.4, 0.4, 0]), np.array([50.0, 10, 7, 3])
    ).tolist() == [1, 0, 1, 0]


def test_landing_phase_compensates_for_rounding_a_large_unit():
    assert run_landing_phase(
        np.array([0.3, 0, 0, 1, 1]), np.array([100.0, 40, 20, 10, 5])
    ).tolist() == [0, 1, 0, 0, 1]
