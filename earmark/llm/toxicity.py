"""Toxicity scores from a linear classifier over character n-grams.

As in Wang and Manning (2012), a feature is the presence of an n-gram, scaled by the n-gram's naive Bayes
log-count ratio. Weights are sparse and scores are not length-normalized, so a long clean text does not
accumulate a high score and toxic content is not diluted by the surrounding text.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, log, when, xxhash64

from earmark.llm.batches import map_texts
from earmark.llm.columns import text_or_empty, whole_row
from earmark.llm.staging import stage
from earmark.operators.ordering import top_per_group

_SHORTEST, _LONGEST = 3, 8
# An odd number near 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15).astype(np.int64)
# Number of leading hash bits used to filter out most n-grams before the exact lookup.
_PREFILTER_BITS = 20
_NGRAMS_PER_BATCH = 1 << 21
_CHARACTERS_PER_BATCH = 1 << 18
# Chi-squared critical value for one degree of freedom at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83
_PSEUDO_COUNT = 10
# Smoothed target for clean examples. At 0, the bias would keep decreasing with the number of examples until a
# single insult no longer outweighed it.
_CLEAN_TARGET = 0.05
# Examples are near-duplicates if they match on any of several MinHash bands computed from their word shingles.
_SHINGLE_WORDS, _COPY_MARKS = 5, 4


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted 64-bit hashes of the selected ``ngrams``, with their log-count ``ratios`` and learned ``weights``."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column of ``docs`` (text, ...). Scores range from 0 (clean) to 1 (toxic).

        Each text is scored in full and independently, so identical texts get identical scores. Null and empty
        texts are scored on the bias alone.
        """

        def predict_probability(present: np.ndarray) -> float:
            return _sigmoid(self.bias + self.ratios[present] @ self.weights[present])

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    predict_probability(present)
                    for present in _ngram_presence(texts, self.ngrams)
                ],
                pa.float64(),
            )

        return docs.withColumn("score", arrow_udf(score_texts, "double")(_text_bytes()))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
        scored = self.score(docs.select(whole_row(), "text"))
        return scored.filter(col("score") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 20_000,
    max_features: int = 8_192,
    l1: float = 0.1,
    l2: float = 0.3,
) -> ToxicityModel:
    """Fit a classifier on the ``docs`` (doc_id, text) labeled 0 or 1 in ``labels`` (doc_id, toxic).

    Training samples at most ``rows_per_class`` documents per class by the hash of their ids. N-grams are
    counted on the executors, and the driver collects only ``max_features`` bits per document. Class weights
    are balanced; ``l1`` and ``l2`` are the regularization strengths.

    Rows with null ids or labels are ignored. Identical texts are deduplicated, and conflicting labels resolve to 1.
    Near-duplicates with the same label are approximately deduplicated too. If either class has no examples, every
    text gets the smoothed fraction of toxic labels: 0.5 with no examples at all. Other columns are ignored.
    """
    examples = _sample_training_examples(docs, labels, rows_per_class)
    num_clean, num_toxic = examples.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    if not (num_clean and num_toxic):
        return ToxicityModel(
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0),
            float(np.log((num_toxic + 1) / (num_clean + 1))),
        )
    ngrams, ratios = _select_toxic_ngrams(examples, max_features)

    def pack_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                zlib.compress(np.packbits(present))
                for present in _ngram_presence(texts, ngrams)
            ],
            pa.binary(),
        )

    rows = examples.select(
        "toxic", arrow_udf(pack_features, "binary")("text").alias("bits")
    ).toArrow()
    rows = rows.sort_by([("toxic", "ascending"), ("bits", "ascending")])
    feature_bits = np.frombuffer(
        b"".join(map(zlib.decompress, rows["bits"].to_pylist())), np.uint8
    ).reshape(len(rows), -1)
    weights, bias = _fit_logistic(
        np.ascontiguousarray(feature_bits.T), ratios, rows["toxic"].to_numpy(), l1, l2
    )
    return ToxicityModel(
        ngrams[weights != 0], ratios[weights != 0], weights[weights != 0], bias
    )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Return a bounded training sample of deduplicated texts, as bytes, with their labels."""
    doc_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "toxic IN (0, 1)"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = stage(doc_labels.join(docs.select("doc_id").distinct(), "doc_id"))
    clean, toxic = (
        doc_labels.filter(f"toxic = {label}")
        .orderBy(xxhash64("doc_id"))
        .limit(rows_per_class)
        for label in (0, 1)
    )
    sampled = docs.select("doc_id", _text_bytes().alias("text")).join(
        broadcast(stage(clean.union(toxic))), "doc_id"
    )
    unique_by_id = sampled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    unique_by_text = unique_by_id.groupBy("text").agg(
        F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")
    )
    return _drop_near_duplicate_examples(stage(unique_by_text))


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop most near-duplicates. A large group would make its harmless words look more predictive than any insult."""
    bands = map_texts(_minhash_bands, pa.list_(pa.int64())).alias("marks")
    representatives = stage(examples.select("doc_id", "toxic", bands))
    for band in range(_COPY_MARKS):
        representatives = top_per_group(
            representatives, ["toxic", f"marks[{band}]"], ["doc_id"], 1
        ).drop("rank")
    return examples.join(
        broadcast(stage(representatives.select("doc_id"))), "doc_id"
    ).drop("doc_id")


def _minhash_bands(text: bytes) -> np.ndarray:
    """Sum two MinHash values per band. A band's collision probability is the squared shingle Jaccard similarity."""
    words = text.split()
    shingles = [
        *map(b" ".join, zip(*(words[start:] for start in range(_SHINGLE_WORDS))))
    ] or [text]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64).view(
        np.int64
    )
    minhashes = []
    for _ in range(2 * _COPY_MARKS):
        hashes *= _HASH_MULTIPLIER
        minhashes.append(hashes.min())
    return np.reshape(minhashes, (_COPY_MARKS, 2)).sum(axis=1)


def _ngram_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Yield the character n-gram hashes of each distinct lowercased word, padded with a space on both sides.

    N-grams that span words are excluded: most are so rare that they correlate with a class by chance. Hashes keep
    all 64 bits because, with fewer buckets, n-grams of a long clean text would collide with predictive ones.
    """
    padded = (
        f" {' '.join(dict.fromkeys(text.decode(errors='replace').lower().split()))} "
    )
    for start in range(0, len(padded), _CHARACTERS_PER_BATCH):
        window = padded[start : start + _CHARACTERS_PER_BATCH + _LONGEST - 1]
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        hashes = code_points * _HASH_MULTIPLIER
        in_word = code_points != ord(" ")
        hash_arrays = []
        can_extend = np.ones(len(code_points), bool)
        for length in range(2, _LONGEST + 1):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
            if length >= _SHORTEST:
                hash_arrays.append(hashes.compress(can_extend[:-1]))
            can_extend = can_extend[:-1] & in_word[length - 1 :]
        yield np.concatenate(hash_arrays)


def _ngram_presence(texts: pa.Array, ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a boolean mask per text, indicating which of the sorted ``ngrams`` it contains."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[ngrams >> (64 - _PREFILTER_BITS)] = True
    for text in texts:
        present = np.zeros(len(ngrams), bool)
        for hashes in _ngram_hashes(text.as_py()):
            candidates = hashes[
                prefilter.take(
                    (hashes >> (64 - _PREFILTER_BITS)) & (len(prefilter) - 1)
                )
            ]
            indices = np.searchsorted(ngrams[:-1], candidates)
            present[indices[ngrams[indices] == candidates]] = True
        yield present


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per n-gram and class as (ngram, clean, toxic)."""
    buffers, buffer_sizes = ([], []), [0, 0]

    def count_hashes(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate(hashes), return_counts=True)

    def flush(label: int) -> pa.RecordBatch:
        ngrams, counts = count_hashes(buffers[label])
        buffers[label].clear()
        buffer_sizes[label] = 0
        return pa.record_batch(
            {"ngram": ngrams, "clean": counts * (1 - label), "toxic": counts * label}
        )

    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
            buffers[label].append(count_hashes(list(_ngram_hashes(text.as_py())))[0])
            buffer_sizes[label] += len(buffers[label][-1])
            if buffer_sizes[label] > _NGRAMS_PER_BATCH:
                yield flush(label)
    yield from (flush(label) for label in (0, 1) if buffers[label])


def _select_toxic_ngrams(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams most associated with the toxic class by a G-test, and their log-count ratios.

    N-grams associated with the clean class are excluded, since harmless words should not offset toxic content.
    """
    counts = examples.mapInArrow(_count_documents, "ngram long, clean long, toxic long")
    counts = stage(
        counts.groupBy("ngram").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    total_clean, total_toxic = counts.selectExpr(
        "coalesce(sum(clean), 0) + 1", "coalesce(sum(toxic), 0) + 1"
    ).first()
    toxic_fraction = total_toxic / (total_clean + total_toxic)
    clean, toxic = col("clean"), col("toxic")

    def g_test_term(observed: Column, expected_fraction: float) -> Column:
        return when(
            observed > 0,
            2 * observed * log(observed / ((clean + toxic) * expected_fraction)),
        ).otherwise(0.0)

    # The pseudo-count is split in proportion to class size, so the ratios of rare n-grams shrink towards 0.
    ratio = log(
        (toxic / toxic_fraction + _PSEUDO_COUNT)
        / (clean / (1 - toxic_fraction) + _PSEUDO_COUNT)
    )
    g_statistic = g_test_term(toxic, toxic_fraction) + g_test_term(
        clean, 1 - toxic_fraction
    )
    significant = counts.filter((ratio > 0) & (g_statistic > _G_TEST_CRITICAL_VALUE))
    selected = (
        significant.orderBy(g_statistic.desc(), "ngram")
        .limit(max_features)
        .select("ngram", ratio.alias("ratio"))
        .toArrow()
    )
    return tuple(column.to_numpy() for column in selected.sort_by("ngram").columns)


def _fit_logistic(
    feature_bits: np.ndarray,
    ratios: np.ndarray,
    labels: np.ndarray,
    l1: float,
    l2: float,
    num_epochs: int = 100,
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression by coordinate descent.

    Each row of ``feature_bits`` packs eight features for all examples.
    """
    sample_weights = (len(labels) / 2 / np.bincount(labels))[labels]
    targets = np.maximum(labels, _CLEAN_TARGET)
    weights, bias, margins = np.zeros(len(ratios)), 0.0, np.zeros(len(labels))

    def compute_gradient_and_hessian(rows) -> tuple[float, float]:
        predicted = _sigmoid(margins[rows] + bias)
        return (
            sample_weights[rows] @ (predicted - targets[rows]),
            sample_weights[rows] @ (predicted * (1 - predicted)) + 1e-9,
        )

    for epoch in range(num_epochs):
        gradient, hessian = compute_gradient_and_hessian(slice(None))
        bias -= float(np.clip(gradient / hessian, -1, 1))
        # Most weights stay zero, so update only the active set, with a full pass every tenth epoch.
        for feature in np.flatnonzero(weights) if epoch % 10 else range(len(ratios)):
            rows = np.flatnonzero(
                feature_bits[feature // 8] & np.uint8(128 >> feature % 8) != 0
            )
            scale = ratios[feature]
            old_weight = weights[feature]
            gradient, hessian = compute_gradient_and_hessian(rows)
            numerator = scale * scale * hessian * old_weight - scale * gradient
            proposed_weight = (
                np.sign(numerator)
                * max(abs(numerator) - l1, 0)
                / (scale * scale * hessian + l2)
            )
            # Newton steps overshoot where the sigmoid saturates, so clip each step to a margin change of at most 1.
            weights[feature] = np.clip(
                proposed_weight,
                old_weight - 1 / abs(scale),
                old_weight + 1 / abs(scale),
            )
            margins[rows] += scale * (weights[feature] - old_weight)
    return weights, bias
