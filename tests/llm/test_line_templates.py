"""Tests for template-based line deduplication, using handwritten cases and a pure-Python reference."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil

from earmark.llm import jobs
from earmark.llm.line_templates import drop_recurring_lines
from earmark.sources import scratch
from tests.llm import corpus
from tests.llm.corpus import make_random_text
from tests.support import get_executed_plan, collect_rows, collect_sorted_tuples


def reference_dedup(texts: dict[int, str]) -> list[tuple]:
    def tokenize_and_mask(line):
        words = corpus.words(line)
        masked = ["<*>" if re.search("[0-9]", word) else word for word in words]
        return tuple(masked if len(masked) - masked.count("<*>") >= 2 else words)

    def get_fields(tokens):
        return [
            (len(tokens), tokens[:3], pos, tokens[pos]) for pos in range(3, len(tokens))
        ]

    def get_template(tokens):
        counts = sorted((support[field] for field in get_fields(tokens)), reverse=True)
        if not counts or (median_support := counts[ceil(len(counts) / 2) - 1]) < 3:
            return tokens
        return tuple(
            field
            for field in get_fields(tokens)
            if support[field] >= 3 and 2 * support[field] > median_support
        )

    def should_keep_line(tokens, doc_id):
        doc_ids = doc_ids_by_template[get_template(tokens)]
        min_docs = 3 if len(tokens) >= 3 else 50
        is_recurring = len(doc_ids) >= min_docs or (
            len(tokens) > 50 and len({texts[other_id] for other_id in doc_ids}) > 1
        )
        return not is_recurring or min(doc_ids) == doc_id

    tokenized_docs = {
        doc_id: [tokenize_and_mask(line) for line in text.split("\n")]
        for doc_id, text in texts.items()
    }
    support = Counter(
        field
        for lines in tokenized_docs.values()
        for tokens in lines
        for field in get_fields(tokens)
    )
    doc_ids_by_template, rows = defaultdict(set), []
    for doc_id, lines in tokenized_docs.items():
        for tokens in lines:
            doc_ids_by_template[get_template(tokens)].update([doc_id] if tokens else [])
    occurrences_by_passage = defaultdict(list)
    duplicate_passage_lines = set()
    for doc_id, lines in tokenized_docs.items():
        non_blank_lines = [
            (line_no, get_template(tokens), len(tokens))
            for line_no, tokens in enumerate(lines)
            if tokens
        ]
        for start, end in combinations(range(len(non_blank_lines) + 1), 2):
            line_numbers, templates, lengths = zip(*non_blank_lines[start:end])
            if sum(lengths) > 50:
                occurrences_by_passage[templates].append((doc_id, line_numbers))
    for occurrences in occurrences_by_passage.values():
        if len({texts[doc_id] for doc_id, _ in occurrences}) > 1:
            duplicate_passage_lines.update(
                (doc_id, line_no)
                for doc_id, line_numbers in occurrences
                if doc_id != min(occurrences)[0]
                for line_no in line_numbers
            )
    for doc_id, text in sorted(texts.items()):
        lines = enumerate(zip(text.split("\n"), tokenized_docs[doc_id]))
        kept_lines = [
            line
            for line_no, (line, tokens) in lines
            if should_keep_line(tokens, doc_id)
            and (doc_id, line_no) not in duplicate_passage_lines
        ]
        rows.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(tokenized_docs[doc_id]) - len(kept_lines),
            )
        )
    return rows


def run_line_dedup(spark, rows, **options) -> list[tuple]:
    result_df = drop_recurring_lines(corpus.make_documents_df(spark, rows), **options)
    return collect_sorted_tuples(result_df.select("doc_id", "text", "n_dropped_lines"))


def test_drops_boilerplate_with_variable_fields_and_keeps_content(spark):
    def make_content(n):
        return [
            f"It was the {make_random_text(n, 6)}",
            "",
            "Yes.",
            f"{n} {n + 1} {n + 2}",
            f"shared by two {make_random_text(n // 2, 4)}",
        ]

    def make_boilerplate(n):
        return [
            f"Page {n} of 12",
            f"This  was posted by {'ann' if n < 3 else make_random_text(n, 1)} in the forum\r",
        ]

    rows = [
        (
            n,
            "\n".join(
                [make_boilerplate(n)[0], *make_content(n), make_boilerplate(n)[1]]
            ),
        )
        for n in range(12)
    ]
    cleaned_rows = [(n, "\n".join(make_content(n)), 2) for n in range(12)]
    assert run_line_dedup(spark, rows) == [(*rows[0], 0), *cleaned_rows[1:]]
    assert run_line_dedup(spark, rows, keep_first=False) == cleaned_rows


def test_drops_short_lines_only_at_high_document_frequency(spark):
    def make_content(n):
        return f"{make_random_text(n, 5)}\n \n{'Yes.' if n else 'No.'}"

    rows = [(n, f"Advertisement\n{make_content(n)}\nRead more") for n in range(50)]
    assert run_line_dedup(spark, rows) == [
        (*rows[0], 0),
        *((n, make_content(n), 2) for n in range(1, 50)),
    ]


def test_deduplicates_long_passage_shared_by_two_distinct_texts(spark):
    long_passage = make_random_text("quoted", 51)
    short_passage = make_random_text("shorter", 50)
    duplicate_text = make_random_text("copied", 80)
    rows = [
        (1, f"{long_passage}\n{short_passage}\none"),
        (2, f"two\n{long_passage}\n{short_passage}"),
        (3, duplicate_text),
        (4, duplicate_text),
    ]
    assert run_line_dedup(spark, rows) == [
        (*rows[0], 0),
        (2, "two", 2),
        (3, duplicate_text, 0),
        (4, duplicate_text, 0),
    ]
    rows[1] = (2, f"{long_passage}\ntwo\n{short_passage}")
    assert run_line_dedup(spark, rows) == [
        (*rows[0], 0),
        (2, f"two\n{short_passage}", 1),
        (3, duplicate_text, 0),
        (4, duplicate_text, 0),
    ]


def test_deduplicates_passages_spanning_consecutive_lines(spark):
    def make_passage(seed, *line_lengths):
        return "\n".join(
            make_random_text(f"{seed} {n}", length)
            for n, length in enumerate(line_lengths)
        )

    long_passage = make_passage("long", 1, 37, 30, 37, 2)
    min_length_passage = make_passage("enough", 20, 30, 1)
    short_passage = make_passage("too few", 20, 30)
    original = (1, f"{long_passage}\n{min_length_passage}\n{short_passage}\nthe end")
    double_spaced = (2, "before\n" + long_passage.replace("\n", "\n\n") + "\nafter")
    duplicated = (3, f"{min_length_passage}\nits own")
    interrupted = (4, f"{short_passage}\ninterrupted\nthe end")
    expected = [
        (*original, 0),
        (2, "before" + "\n" * 5 + "after", 5),
        *[(3, "its own", 3)] * 2,
        (*interrupted, 0),
    ]
    assert (
        run_line_dedup(
            spark, [original, double_spaced, duplicated, duplicated, interrupted]
        )
        == expected
    )


def test_matches_reference_on_random_log_lines(spark):
    rng = random.Random(0)

    def make_random_line():
        return " ".join(
            rng.choices(
                ["a", "b", "n7", make_random_text(rng.random(), 1)],
                [12, 3, 1, 3],
                k=rng.randrange(9),
            )
        )

    texts = {
        doc_id: "\n".join(make_random_line() for _ in range(6)) for doc_id in range(150)
    }
    assert run_line_dedup(spark, texts.items()) == reference_dedup(texts)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    footer = "all rights are reserved"
    rows = [
        *corpus.make_edge_case_rows(),
        (None, footer),
        (1, footer),
        (1, footer),
        (2, f"{footer}\nx\n" * 30_000),
    ]
    docs_df = corpus.make_documents_df(spark, rows)
    result_df = drop_recurring_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_dropped_lines"]
    expected_df = corpus.make_documents_df(
        spark, [*rows[:-3], (1, ""), (1, ""), (2, "x\n" * 30_000)]
    )
    assert collect_sorted_tuples(
        result_df.drop("n_dropped_lines")
    ) == collect_sorted_tuples(expected_df)


def test_empty_table(spark):
    assert collect_rows(drop_recurring_lines(corpus.make_documents_df(spark, []))) == []


def test_job_on_sample_documents_uses_no_python_udfs(spark, sample_tables, monkeypatch):
    def check_plan_and_stage(df, original_stage=scratch.stage):
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop",
            get_executed_plan(df),
        )
        return original_stage(df)

    monkeypatch.setattr(scratch, "stage", check_plan_and_stage)
    expected = reference_dedup(
        {doc["doc_id"]: doc["text"] for doc in corpus.read_sample_rows(sample_tables)}
    )
    assert (
        collect_sorted_tuples(
            check_plan_and_stage(jobs.texts_without_boilerplate(spark, sample_tables))
        )
        == expected
    )
    assert any(num_dropped for *_, num_dropped in expected)
