"""Tests for the toxicity classifier on held-out and edge-case texts."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earmark.llm import jobs, toxicity
from earmark.llm.toxicity import fit_toxicity
from tests.llm import corpus
from tests.support import frame, collect_rows, sample_folder, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up words that stand in for insults.
TOXIC_WORDS = ["zwarbf", "qüexyd", "jabwacz"]


def make_labelled_rows():
    return [
        (
            n,
            f"{corpus.make_random_text(n, 30)} {TOXIC_WORDS[n % 3] if n % 4 == 0 else ''}",
            int(n % 4 == 0),
        )
        for n in range(240)
    ]


@pytest.fixture(scope="module")
def training(spark):
    docs_df = corpus.make_documents_df(
        spark, [row[:2] for row in make_labelled_rows()] + corpus.make_edge_case_rows()
    )
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
        (9001, 0),
        (9007, 0),
        (9007, 0),
        (9008, 0),
    ]
    return docs_df, frame(
        spark,
        LABELS_SCHEMA,
        [(row[0], row[2]) for row in make_labelled_rows()] + edge_case_labels,
    )


def test_detects_toxic_words_regardless_of_position_and_text_length(spark, training):
    padding = corpus.make_random_text("padding", 90_000)
    toxic_rows = [
        (1, "QÜEXYD!"),
        (2, f"{padding} zwarbf"),
        (3, f"{padding[: 2**18 - 5]} jabwacz {padding}"),
    ]
    docs_df = corpus.make_documents_df(spark, toxic_rows + corpus.make_edge_case_rows())
    model = fit_toxicity(*training)
    scores = collect_sorted_tuples(model.score(docs_df).select("doc_id", "score"))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score >= 0.7] == [1, 2, 3]
    assert (
        dict(scores)[9001]
        == dict(scores)[9002]
        == pytest.approx(1 / (1 + np.exp(-model.bias)))
    )
    assert collect_sorted_tuples(
        model.drop_toxic(docs_df, 0.7)
    ) == collect_sorted_tuples(
        corpus.make_documents_df(spark, corpus.make_edge_case_rows())
    )


@settings(deadline=None, derandomize=True)
@given(st.text("abÉé*😀 \n", max_size=60))
def test_features_are_per_word_character_ngrams(text):
    padded_words = [f" {word} " for word in text.lower().split()]
    ngrams = {
        word[start : start + n]
        for word in padded_words
        for n in range(3, 9)
        for start in range(len(word) - n + 1)
    }
    assert len(set(np.concatenate(list(toxicity._ngram_hashes(text.encode()))))) == len(
        ngrams
    )


def test_near_duplicate_toxic_texts_do_not_dominate_training(spark):
    benign_words = corpus.words(corpus.make_random_text("spam", 1_000))
    near_duplicates = [
        (
            1_000 + n,
            " ".join([*benign_words[:n], TOXIC_WORDS[0], *benign_words[n + 1 :]]),
            1,
        )
        for n in range(0, 1_000, 5)
    ]
    rows = make_labelled_rows() + near_duplicates
    labels_df = frame(
        spark, LABELS_SCHEMA, [(doc_id, toxic) for doc_id, _, toxic in rows]
    )
    model = fit_toxicity(
        corpus.make_documents_df(spark, [row[:2] for row in rows]), labels_df
    )
    held_out_rows = [*enumerate(TOXIC_WORDS), (3, " ".join(benign_words[:40]))]
    assert collect_sorted_tuples(
        model.drop_toxic(corpus.make_documents_df(spark, held_out_rows), 0.7).select(
            "doc_id"
        )
    ) == [(3,)]


def test_capped_training_sample_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    model, repartitioned_model = (
        fit_toxicity(df, labels_df, rows_per_class=30)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert len(model.ngrams) and (model.ratios > 0).all()
    assert np.array_equal(model.ngrams, repartitioned_model.ngrams) and np.array_equal(
        model.weights, repartitioned_model.weights
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 0), (2, 1)], 0.525)],
)
def test_too_few_labels_give_a_constant_score(spark, labels, score):
    docs_df = corpus.make_documents_df(spark, [(1, "a"), (2, None)])
    model = fit_toxicity(docs_df, frame(spark, LABELS_SCHEMA, labels))
    assert (
        collect_sorted_tuples(model.score(docs_df).select("score"))
        == [(pytest.approx(score),)] * 2
    )
    assert collect_rows(model.score(corpus.make_documents_df(spark, []))) == []


def test_held_out_accuracy(spark):
    data_dir = sample_folder("sf0.1")
    results_by_id = {
        row["doc_id"]: row
        for row in collect_rows(jobs.toxicity_scores(spark, data_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in results_by_id.items()
    )
    assert all(
        row["predicted"] == (row["score"] >= 0.7) for row in results_by_id.values()
    )
    labelled_results = [
        label | results_by_id[label["doc_id"]]
        for label in corpus.read_sample_rows(data_dir, "labels")
    ]
    positive_rate_by_label = [
        np.mean(
            [
                row["predicted"]
                for row in labelled_results
                if row["held_out"] and row["toxic"] == y
            ]
        )
        for y in (0, 1)
    ]
    assert positive_rate_by_label[0] < 0.01 and positive_rate_by_label[1] > 0.85
