"""Tests for secret spans against reference regexes, and for owner-based classification. All credentials are fake."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

from earmark.llm import jobs
from tests.llm import corpus
from tests.support import collect_rows

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def make_fake_secret(seed: str, length: int = 18) -> str:
    return "".join(
        random.Random(seed).sample(string.ascii_letters + string.digits, length)
    )


def reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def run_secret_scan(spark, data_dir, rows) -> list[dict]:
    table = pa.Table.from_pylist(
        [dict(zip(corpus.SCHEMA.names, row)) for row in rows], corpus.SCHEMA
    )
    pq.write_table(table, data_dir / "documents.parquet")
    return collect_rows(jobs.secret_spans(spark, data_dir))


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["ToKen", "api_key", "ſecret", "=", ": ", "'", " ", "\n", "😀"]
    fragments += ["AKIA", "Q7Z3K9W", "0a1b2c3d", "token=", "="]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=40)), "a") for doc_id in range(400)
    ] + corpus.make_edge_case_rows()
    rows.append(
        (500, f"{corpus.make_random_text('long', 50_000)} secret={'0f' * 9}", None)
    )
    texts_by_id = {row[0]: row[1] for row in rows}
    actual = run_secret_scan(spark, tmp_path, rows)
    assert len(actual) == len(rows) and all(
        sum(row[f"n_{kind}"] for row in actual) for kind in REFERENCE_PATTERNS
    )
    for row in actual:
        expected_spans = reference_spans(texts_by_id[row["doc_id"]])
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.startswith(tuple(REFERENCE_PATTERNS))
        ] == expected_spans


def test_adds_only_likely_live_secrets_to_base_spans(spark, tmp_path):
    shared_example = (
        f"npm_{make_fake_secret('manual')} password={make_fake_secret('tutorial')}"
    )
    rows = [(doc_id, shared_example, f"owner {doc_id}") for doc_id in range(3)] + [
        (3, f"npm_{make_fake_secret('own')}", "owner 0")
    ]
    actual = {
        row["doc_id"]: (row["spans"], row["n_live"], row["n_example"])
        for row in run_secret_scan(spark, tmp_path, rows)
    }
    assert actual == dict.fromkeys(range(3), ("assign:23:50", 0, 2)) | {
        3: ("vendor:0:22", 1, 0)
    }


def test_assignment_span_includes_keyword_and_is_classified_by_value(spark, tmp_path):
    value = "0123456789abcdef"
    texts = [
        f'😀 Token = "{value}"',
        f"passwd:{value}",
        f"secret={value}",
        "password = too_short",
    ]
    actual = run_secret_scan(
        spark,
        tmp_path,
        [(doc_id, text, f"owner {doc_id}") for doc_id, text in enumerate(texts)],
    )
    assert {row["doc_id"]: (row["spans"], row["n_example"]) for row in actual} == {
        0: ("assign:2:27,hex:11:27", 2),
        1: ("assign:0:23,hex:7:23", 2),
        2: ("assign:0:23,hex:7:23", 2),
        3: ("", 0),
    }


def test_empty_table(spark, tmp_path):
    assert run_secret_scan(spark, tmp_path, []) == []
