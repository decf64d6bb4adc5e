"""Pack tokenised documents into training sequences, splitting only those that are longer than a sequence.

``tokenize_and_split`` tokenises, ``pack_pieces`` assigns each piece a sequence and offset, and ``assemble_sequences``
concatenates the ids. Token ids are stored as binary little-endian unsigned 32-bit integers, the format trainers read.
"""

import string
from collections.abc import Callable, Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)
from tokenizers import Tokenizer

from earmark.llm.batches import BATCH_BYTES, text_slices
from earmark.llm.columns import restore_row, text_or_empty, whole_row
from earmark.llm.complements import choose_patterns
from earmark.llm.staging import stage
from earmark.operators.ordering import number_all

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_PARTS = 1_000_000
_SLOT_COLUMNS = ("length", "first_sequence", "sequences", "first_offset", "copies")


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text), append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``. The
    tokenizer file is read on the driver and sent to the executors.

    Null or empty text produces only the end token. Duplicate rows and null ids are tokenised like any other row.
    Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    end_token = np.array(end_id, _TOKEN_ID_DTYPE).tobytes()
    piece_bytes = capacity * _TOKEN_ID_DTYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in text_slices(batches, BATCH_BYTES):
            encoder = encoder or _Encoder(tokenizer_json)
            encoded = (ids.as_py() + end_token for ids in encoder.encode(batch["text"]))
            pieces = [
                [
                    ids[start : start + piece_bytes]
                    for start in range(0, len(ids), piece_bytes)
                ]
                for ids in encoded
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "pieces": pa.array(pieces, pa.list_(pa.binary())),
                }
            )

    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    return (
        texts.mapInArrow(
            tokenize_batches,
            f"doc_id {dict(texts.dtypes)['doc_id']}, pieces array<binary>",
        )
        .selectExpr("doc_id", "posexplode(pieces) AS (piece, ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) div {_TOKEN_ID_DTYPE.itemsize} length",
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, *, capacity: int = 4096) -> DataFrame:
    """Add or overwrite the ``sequence_id`` and ``offset`` columns of ``pieces`` (doc_id, piece, length, ...).

    Only a histogram of piece lengths is collected, from which ``choose_patterns`` lays out all sequences. Pieces
    are then ranked globally by length, with ties broken by id, and assigned in order to slots of that length.
    Duplicate rows each get their own slot. Every column is shuffled once, so drop unneeded columns first.
    """
    # The unique tiebreaker lets the ranking split a run of duplicate rows.
    keyed = stage(
        pieces.select(whole_row(), monotonically_increasing_id().alias("tiebreak"))
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("row.length").between(1, capacity), col("row.length"))
    for length, count in keyed.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        length_counts[length] = count

    slots = pieces.sparkSession.createDataFrame(_slot_runs(length_counts))
    ranked = number_all(
        keyed, ["row.length", "row.doc_id", "row.piece", "tiebreak"], "rank"
    )
    join_condition = expr(
        "row.length = length AND rank >= first_rank AND rank < first_rank + sequences * copies"
    )
    return restore_row(
        ranked.join(broadcast(slots), join_condition),
        sequence_id=expr("first_sequence + (rank - first_rank) % sequences"),
        offset=expr("first_offset + (rank - first_rank) div sequences * length"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``sequence_id``, ``ids`` and the ordered ``pieces``."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("parts")
    return (packed_pieces.groupBy("sequence_id").agg(parts)).select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _slot_runs(length_counts: np.ndarray) -> pa.Table:
    """Return one row per packing pattern and length, with the rank of the first piece assigned to it."""
    runs, first_sequence = [], 0
    for pattern, num_sequences in choose_patterns(length_counts):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            runs.append((length, first_sequence, num_sequences, offset, copies))
            offset += length * copies
        first_sequence += num_sequences
    slots = dict(
        zip(
            _SLOT_COLUMNS,
            np.array(sorted(runs), np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
        )
    )
    slot_counts = slots["sequences"] * slots["copies"]
    return pa.table(slots | {"first_rank": np.cumsum(slot_counts) - slot_counts})


class _Encoder:
    """Encodes texts as token ids.

    If the tokenizer marks word ends and ignores whitespace, a text's ids are the concatenated ids of its words.
    In that case words are tokenised separately from their trailing punctuation, and the results are cached.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        per_word_ids = b"".join(
            map(self._ids, ["It's", "one", ",", "two", "?!", "3", "4"])
        )
        self._goes_by_words = (
            bool(suffix)
            and self._ids(" It's one,  two?!\n\t3\x0b\x0c\r4 ") == per_word_ids
        )
        self._known = pa.table(
            {"part": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return (
            _encode_by_distinct_parts(texts, self._words)
            if self._goes_by_words
            else self._each(texts)
        )

    def _words(self, words: pa.Array) -> pa.Array:
        stripped = pc.ascii_rtrim(words, string.punctuation)
        has_trailing_punct = pc.and_(
            pc.utf8_is_alpha(stripped), pc.not_equal(stripped, words)
        )
        separated = pc.replace_substring_regex(
            words.filter(has_trailing_punct), "[[:punct:]]+", r" \0"
        )
        return _encode_by_distinct_parts(
            pc.replace_with_mask(words, has_trailing_punct, separated), self._parts
        )

    def _parts(self, parts: pa.Array) -> pa.Array:
        cache = self._known[: 0 if len(self._known) > _MAX_CACHED_PARTS else None]
        indices = pc.index_in(parts, cache["part"]).fill_null(-1).to_numpy()
        uncached = parts.filter(indices < 0)
        self._known = pa.concat_tables(
            [cache, pa.table({"part": uncached, "ids": self._new_parts(uncached)})]
        ).combine_chunks()
        return (
            self._known["ids"]
            .take(
                np.where(indices < 0, len(cache) + np.cumsum(indices < 0) - 1, indices)
            )
            .chunk(0)
        )

    def _new_parts(self, parts: pa.Array) -> pa.Array:
        is_alpha = pc.utf8_is_alpha(parts).to_numpy(zero_copy_only=False)
        batches = batched(parts.filter(is_alpha).to_numpy(zero_copy_only=False), 128)
        alpha_ids = pa.array(
            [ids for batch in batches for ids in self._plain_words(batch)], pa.binary()
        )
        indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_ids) + np.cumsum(~is_alpha)
            )
            - 1
        )
        return pa.concat_arrays([alpha_ids, self._each(parts.filter(~is_alpha))]).take(
            indices
        )

    def _plain_words(self, words: tuple[str, ...]) -> list[bytes]:
        """Encode alphabetic words in one tokenizer call and split the ids at the end-of-word tokens.

        Falls back to one call per word if the number of end-of-word tokens differs from the number of words.
        """
        ids = self._ids(" ".join(words))
        ends = (
            (np.flatnonzero(self._ends_word[np.frombuffer(ids, _TOKEN_ID_DTYPE)]) + 1)
            * _TOKEN_ID_DTYPE.itemsize
        ).tolist()
        if len(ends) != len(words):
            return list(map(self._ids, words))
        return [ids[start:end] for start, end in pairwise([0, *ends])]

    def _each(self, texts: pa.Array) -> pa.Array:
        return pa.array([self._ids(text.as_py()) for text in texts], pa.binary())

    def _ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()


def _encode_by_distinct_parts(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Split texts on whitespace, ``encode`` each distinct part once, and concatenate the encodings per text."""
    parts = pc.ascii_split_whitespace(texts)
    dict_array = parts.flatten().dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            parts.offsets, encode(dict_array.dictionary).take(dict_array.indices)
        ),
        b"",
    )
