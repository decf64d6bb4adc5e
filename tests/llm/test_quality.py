"""Tests for quality metrics against a brute-force reference, and for rule ordering and short-circuit evaluation."""

import random
import re
from collections import Counter

from pyspark.sql.functions import length, repeat, sha2

from earmark.llm import jobs
from earmark.llm.quality import RULES, Rule, apply_rules, estimate_rules
from tests.llm import corpus
from tests.support import (
    get_executed_plan,
    collect_rows,
    sample_folder,
    collect_sorted_tuples,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_and_extra_columns_pass_through(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "<b>\n", " \n"], k=rng.randrange(70)))
        for _ in range(200)
    ]
    rows = [
        *enumerate([*texts, "x " * 8, "x " * 9, "line\r\nline\nline"]),
        *corpus.make_edge_case_rows(),
    ]
    actual = collect_rows(
        apply_rules(corpus.make_documents_df(spark, rows), report=COUNT_COLUMNS)
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        row[:2] for row in rows
    )
    for row in actual:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            row["text"]
        )
        assert row["kept"] is (row["failed_rule"] is None) and (
            row["n_words"] >= 20 or not row["kept"]
        )
        assert (row["words"], row["row"], row["a.b c"]) == ("words", "row", "a.b c")


def test_each_rule_rejects_matching_low_quality_text(spark):
    clean_text = corpus.make_random_text("clean", 60)
    # Synthetic low-quality texts, keyed by the rule they should fail.
    texts_by_rule = {
        None: clean_text,
        "too_short": corpus.make_random_text("short", 19),
        "repeated_passages": f"{clean_text} {clean_text}",
        "repeated_lines": clean_text + "\nhome" * 6,
        "symbols": clean_text.replace(" ", "## "),
        "word_length": clean_text.replace(" ", "-and-so-on-and-on "),
        "shouting": clean_text.upper(),
        "few_letters": " ".join([clean_text, *map(str, range(100, 160))]),
    }
    assert texts_by_rule.keys() - {None} == {rule.name for rule in RULES}
    result_df = apply_rules(
        corpus.make_documents_df(spark, enumerate(texts_by_rule.values()))
    )
    assert (
        dict(collect_sorted_tuples(result_df.select("failed_rule", "text")))
        == texts_by_rule
    )
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        get_executed_plan(result_df).partition("Coalesce")[0],
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def expensive_predicate(doc):
        return sha2(repeat(doc["text"], 2_000), 512).isNotNull() & (
            length(repeat(doc["text"], 9_000)) > 0
        )

    rules = [
        Rule("never", lambda doc: doc["n_words"] < 0),
        Rule("slow", lambda doc: expensive_predicate(doc) & (doc["n_words"] < 80)),
        Rule("quick", lambda doc: doc["n_words"] < 60),
    ]
    docs_df = corpus.make_documents_df(
        spark, [(size, corpus.make_random_text(size, size)) for size in range(1, 101)]
    )
    estimates = [
        (estimate.rule.name, estimate.rejected_share)
        for estimate in estimate_rules(docs_df, rules)
    ]
    assert estimates == [("quick", 0.59), ("slow", 0.79), ("never", 0.0)]


def test_rules_short_circuit_after_first_failure(spark):
    rules = [
        Rule("empty", lambda doc: doc["n_words"] == 0),
        Rule("divides", lambda doc: 1 / doc["n_words"] > 0.6),
    ]
    result_df = apply_rules(
        corpus.make_documents_df(spark, enumerate(["", "a", "a b"])),
        rules,
        sample_rows=0,
    )
    assert collect_sorted_tuples(result_df.select("doc_id", "failed_rule")) == [
        (0, "empty"),
        (1, "divides"),
        (2, None),
    ]


def test_empty_table(spark):
    assert collect_rows(apply_rules(corpus.make_documents_df(spark, []))) == []


def test_filter_results_agree_with_quality_labels(spark):
    data_dir = sample_folder("sf0.01")
    results_by_id = {
        row["doc_id"]: row
        for row in collect_rows(jobs.quality_verdicts(spark, data_dir))
    }
    for doc in corpus.read_sample_rows(data_dir):
        row, counts = results_by_id[doc["doc_id"]], reference_counts(doc["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        )
        assert not (row["base_failed"] and row["kept"])
    labelled_results = [
        label | results_by_id[label["doc_id"]]
        for label in corpus.read_sample_rows(data_dir, "labels")
    ]
    confusion_matrix = Counter(
        (row["quality"], row["kept"])
        for row in labelled_results
        if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
