"""Tests for the output of each corpus pipeline stage on synthetic, edge-case and empty input."""

from collections import Counter

import corpus_pipeline
from earmark.llm import jobs
from earmark.llm.staging import stage
from tests.llm import corpus
from tests.llm.corpus import make_random_text
from tests.llm.test_packing import check_layout
from tests.llm.test_toxicity import TOXIC_WORDS, LABELS_SCHEMA, make_labelled_rows
from tests.support import frame, collect_rows


def write_corpus(spark, data_dir, rows, labels):
    docs_df = corpus.make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, LABELS_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    footer = "follow us on every channel"
    long_text = make_random_text("near copy", 5_000)
    injected_rows = [
        (300 + n, f"{make_random_text(f'page {n}', 40)}\n{footer}", "web")
        for n in range(4)
    ]
    injected_rows.append((304, f"Read  more\n{footer}\nBack to\ntop", "web"))
    injected_rows.append((305, f" \n{footer}\n", "web"))
    injected_rows += [
        (310, long_text, "books"),
        (311, f"{long_text} more", "books"),
        (312, f"{make_random_text(5, 900)} {TOXIC_WORDS[0]}", "web"),
    ]
    rows = (
        [(doc_id, text, "forum") for doc_id, text, _ in make_labelled_rows()]
        + injected_rows
        + corpus.make_edge_case_rows()
    )
    data_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(doc_id, toxic) for doc_id, _, toxic in make_labelled_rows()],
    )

    docs_df = jobs.read(spark, data_dir)
    stage_outputs = []
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == jobs.read(spark, data_dir).dtypes
        docs_df = stage(transform(spark, docs_df, data_dir))
        stage_outputs.append(collect_rows(docs_df))
    non_toxic, cleaned, deduplicated, mixed, packed = stage_outputs

    def count_by_id(output_rows):
        return Counter(row["doc_id"] for row in output_rows)

    assert count_by_id(non_toxic) == Counter(
        row[0]
        for row in rows
        if not any(word in (row[1] or "") for word in TOXIC_WORDS)
    )
    assert count_by_id(non_toxic) - count_by_id(cleaned) == {305: 1}
    assert [row["doc_id"] for row in cleaned if footer in (row["text"] or "")] == [300]
    assert all(
        row["n_chars"] == (row["text"] and len(row["text"]))
        for row in cleaned
        if row["text"] != ""
    )
    assert count_by_id(cleaned) - count_by_id(deduplicated) == {
        311: 1,
        9002: 1,
        9003: 1,
        9007: 2,
    }
    assert (
        all(row in deduplicated for row in mixed)
        and max(count_by_id(mixed).values()) == 2
    )
    assert count_by_id(piece for piece in packed if piece["piece"] == 0) == count_by_id(
        mixed
    )
    check_layout(packed, jobs.SEQUENCE_TOKENS)


def test_footer_removal_preserves_documents_with_short_lines(spark):
    # Synthetic texts: prose, a word list, and a script written without spaces.
    texts = [
        make_random_text(0, 9),
        make_random_text(1, 200).replace(" ", "\n"),
        "山川草木" * 200,
    ]
    docs_df = corpus.make_documents_df(
        spark,
        [
            (n, f"{text}\nall rights are reserved")
            for n, text in enumerate([*texts, " "])
        ],
    )
    actual = {
        row["doc_id"]: row["text"]
        for row in collect_rows(corpus_pipeline.remove_boilerplate(spark, docs_df, ""))
    }
    assert actual == {
        0: f"{texts[0]}\nall rights are reserved",
        1: texts[1],
        2: texts[2],
    }


def test_empty_corpus(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])))
        == []
    )
