"""Tests that sequence packing preserves all tokens, places pieces contiguously, and uses a near-minimal sequence count."""

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from math import ceil
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from earmark.llm import __main__ as command_line
from earmark.llm import jobs
from earmark.llm.complements import choose_patterns
from earmark.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests import brute_force
from tests.llm import corpus
from tests.support import frame, collect_rows, collect_sorted_tuples


def tokenizer_path(name: str = jobs.TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_pieces(
    rows: list[tuple], capacity: int, tokenizer_name: str = jobs.TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = np.split(token_ids, range(capacity, len(token_ids), capacity))
        pieces += [
            (doc_id, index, index * capacity, len(chunk), chunk.tobytes())
            for index, chunk in enumerate(chunks)
        ]
    return pieces


def check_layout(packed_pieces: list[dict], capacity: int) -> None:
    sequences = brute_force.group_rows(packed_pieces, "sequence_id", "offset")
    for pieces in sequences.values():
        end_offsets = np.cumsum([piece["length"] for piece in pieces])
        assert [piece["offset"] for piece in pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= capacity
    assert (
        len(sequences)
        <= 1.01 * ceil(sum(piece["length"] for piece in packed_pieces) / capacity) + 1
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "byte_bpe_50k.json"])
def test_packing_round_trips_all_document_tokens(spark, name):
    edge_case_texts = [
        "it's ~ 's a~b <|endoftext|> ΟΔΟΣ e \u0301x 1234",
        "a " * 127,
        "a " * 128,
    ]
    rows = [
        *enumerate(
            [
                *edge_case_texts,
                *(corpus.make_random_text(size, size) for size in range(60)),
            ]
        ),
        *corpus.make_edge_case_rows(),
    ]
    pieces_df = tokenize_and_split(
        corpus.make_documents_df(spark, rows),
        tokenizer_path(name),
        end_id=1,
        capacity=128,
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(dict.fromkeys(("rank", "offset", "row"), lit("own"))),
        capacity=128,
    )
    check_layout(collect_rows(packed_df), 128)
    assert Counter(
        collect_sorted_tuples(packed_df.select(pieces_df.columns))
    ) == Counter(reference_pieces(rows, 128, name))
    unpacked = Counter(
        (
            piece["doc_id"],
            piece["piece"],
            sequence["ids"][4 * piece["offset"] :][: 4 * piece["length"]],
        )
        for sequence in collect_rows(assemble_sequences(packed_df))
        for piece in sequence["pieces"]
    )
    assert unpacked == Counter(
        collect_sorted_tuples(packed_df.select("doc_id", "piece", "ids"))
    )


def test_jobs_on_sample_documents(spark, sample_tables, tmp_path):
    packed_pieces = collect_rows(jobs.packed_pieces(spark, sample_tables))
    check_layout(packed_pieces, 4096)
    expected = reference_pieces(
        [
            (doc["doc_id"], doc["text"])
            for doc in corpus.read_sample_rows(sample_tables)
        ],
        4096,
    )
    assert [row[:5] for row in collect_sorted_tuples(packed_pieces)] == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )

    command_line.run(
        spark,
        command_line.parse(["training_sequences", sample_tables, f"{tmp_path}/out"]),
    )
    sequences = dict(
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out").drop("pieces"))
    )
    for piece in packed_pieces:
        token_bytes = sequences[piece["sequence_id"]][4 * piece["offset"] :][
            : 4 * piece["length"]
        ]
        assert zlib.crc32(token_bytes) == piece["ids_crc32"]


def test_empty_table(spark):
    assert collect_rows(jobs.packing_layout(corpus.make_documents_df(spark, []))) == []


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            frame(
                spark, "doc_id int, piece int, length int", [(1, 0, 11), (2, 0, None)]
            ),
            capacity=10,
        )


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 3, 7, 10**12]), min_size=1, max_size=40)
)
def test_patterns_use_each_piece_exactly_once(counts):
    used_counts = Counter()
    for pattern, repeats in choose_patterns(np.array([0, *counts])):
        assert repeats > 0 and sum(pattern.elements()) <= len(counts)
        used_counts.update(
            {length: copies * repeats for length, copies in pattern.items()}
        )
    assert [used_counts[length + 1] for length in range(len(counts))] == counts


@pytest.mark.parametrize(
    ("lengths", "sequences"),
    [
        pytest.param(
            [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12,
            9,
            id="where plain best fit needs eleven",
        ),
        pytest.param([70] * 8 + [25] * 8, 8, id="short pieces serve the residue first"),
    ],
)
def test_matches_known_optimum(lengths, sequences):
    assert (
        sum(
            repeats
            for _, repeats in choose_patterns(np.bincount(lengths, minlength=101))
        )
        == sequences
    )


@pytest.mark.parametrize(
    ("shortest", "longest", "copies"), [(1, 4096, 0), (800, 2500, 0), (1, 1200, 500)]
)
def test_uses_no_more_sequences_than_best_fit_decreasing(shortest, longest, copies):
    lengths = [
        *np.random.default_rng(0).integers(shortest, longest + 1, 1_000),
        *[1500] * copies,
    ]
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(best_fit_index)
                if best_fit_index < len(remaining_capacities)
                else 4096
            )
            - length,
        )
    assert sum(
        repeats for _, repeats in choose_patterns(np.bincount(lengths, minlength=4097))
    ) <= len(remaining_capacities)


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = np.arange(1, 4097)
    counts = np.r_[0, 1e10 * np.exp(-np.log(lengths / 600) ** 2 / 2) / lengths].astype(
        np.int64
    )
    patterns = choose_patterns(counts)
    assert (
        len(patterns) < 3 * 4096
        and sum(repeats for _, repeats in patterns)
        < 1.001 * (counts[1:] @ lengths) / 4096
    )
