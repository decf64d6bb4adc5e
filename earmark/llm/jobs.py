"""Jobs that run each corpus operator with its production settings on the full tables of a source."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    crc32,
    expr,
    lit,
    sort_array,
    struct,
)

from earmark.llm.batches import limit_arrow_batch_size
from earmark.llm.columns import document_key
from earmark.llm.embedding_dedup import group_similar_embeddings
from earmark.llm.html_text import extract_main_text
from earmark.llm.line_templates import drop_recurring_lines
from earmark.llm.mixing import cycled_weights, plan_mix
from earmark.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from earmark.llm.quality import apply_rules
from earmark.llm.secret_scan import BASE_DETECTORS, DETECTORS, scan_secrets
from earmark.llm.simhash import simhash_classes
from earmark.llm.suffix_tree import fit_suffix_tree
from earmark.llm.toxicity import ToxicityModel, fit_toxicity
from earmark.sources.inputs import Source, table_path

TOXICITY_THRESHOLD = 0.7
SIMHASH_OPTIONS = {"shingle_words": 3, "max_distance": 2}
MIX_OPTIONS = {"weighting": cycled_weights(5, 2, 1), "budget": 1.5, "max_repeats": 2}
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, source: Source, table: str = "documents") -> DataFrame:
    """Read a corpus table, limiting the session's Arrow batch size to handle long texts."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(table_path(source, table))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given holdout fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree model trained on six sevenths of the corpus."""
    docs = read(spark, source)
    held_out = _in_fold(2, 7)
    model = fit_suffix_tree(docs.filter(~held_out))
    scores = model.score(docs).withColumns(
        {"held_out": held_out, "train_tokens": expr(f"{model.train_tokens}L")}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_rules(
        read(spark, source).select("doc_id", "text"), report=count_cols
    )
    base_failed = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed"
    return evaluated.selectExpr("doc_id", *count_cols, base_failed, "kept")


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's sampled word count and its source's target for a mix 1.5 times the corpus size."""
    plan = plan_mix(read(spark, source), **MIX_OPTIONS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def near_duplicate_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash_classes(read(spark, source), **SIMHASH_OPTIONS)
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def toxicity_model(spark: SparkSession, source: Source) -> ToxicityModel:
    """Train the toxicity classifier on the labels of two thirds of the documents."""
    return fit_toxicity(
        read(spark, source), read(spark, source, "labels").filter(~_in_fold(1, 3))
    )


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    scored = toxicity_model(spark, source).score(
        read(spark, source).select("doc_id", "text")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _in_fold(1, 3).alias("held_out"), "score", predicted)


def secret_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the spans to redact in each document, formatted as ``kind:start:end``.

    Each document is treated as a repository owned by its source. Base detector matches are always listed, and are
    also counted and hashed separately. Matches from the other detectors are listed only if classified as live.
    ``n_live`` and ``n_example`` count spans by verdict.
    """
    docs = read(spark, source)
    kinds = [detector.kind for detector in DETECTORS]
    span = struct(
        "start",
        array_position(lit(kinds), col("kind")).alias("place"),
        "kind",
        "end",
        "verdict",
    )
    matches = (
        scan_secrets(docs)
        .groupBy("document")
        .agg(sort_array(collect_set(span)).alias("found"))
    )
    is_base = f"span.place <= {len(BASE_DETECTORS)}"

    def count_spans(condition: str) -> str:
        return f"bigint(coalesce(array_size(filter(found, span -> {condition})), 0))"

    def format_spans(condition: str) -> str:
        filtered = f"filter(found, span -> {condition})"
        return f"concat_ws(',', transform({filtered}, span -> span.kind || ':' || span.start || ':' || span.end))"

    return (
        docs.select("doc_id", document_key()).join(matches, "document", "left")
    ).selectExpr(
        "doc_id",
        *(
            count_spans(f"span.kind = '{detector.kind}'") + f" AS n_{detector.kind}"
            for detector in BASE_DETECTORS
        ),
        f"sha2({format_spans(is_base)}, 256) AS base_sha256",
        format_spans(f"{is_base} OR span.verdict = 'live'") + " AS spans",
        *(
            count_spans(f"span.verdict = '{verdict}'") + f" AS n_{verdict}"
            for verdict in ("live", "example")
        ),
    )


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(read(spark, source, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def texts_without_boilerplate(spark: SparkSession, source: Source) -> DataFrame:
    """Remove lines whose template recurs across documents, and count the dropped lines per document."""
    return drop_recurring_lines(read(spark, source).select("doc_id", "text"))


def near_duplicate_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, its group, and a representative flag."""
    return group_similar_embeddings(read(spark, source, "embeddings"), threshold=0.95)


def _pieces(docs: DataFrame, tokenizer_folder: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return tokenize_and_split(
        docs, tokenizer_path, end_id=END_OF_DOCUMENT, capacity=SEQUENCE_TOKENS
    )


def packing_layout(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Return the position of each piece of ``docs`` in the training sequences, with a checksum of its token ids.

    The tokenizer is loaded from ``tokenizer_folder``, which defaults to the TOKENIZER_DIR environment variable.
    """
    pieces = _pieces(docs, tokenizer_folder)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        capacity=SEQUENCE_TOKENS,
    )


def packed_pieces(
    spark: SparkSession, source: Source, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the ``packing_layout`` of all documents."""
    return packing_layout(read(spark, source), tokenizer_folder)


def training_sequences(
    spark: SparkSession, source: Source, tokenizer_folder: str | None = None
) -> DataFrame:
    """Assemble the training sequences with their token ids, using the same layout as ``packed_pieces``."""
    return assemble_sequences(
        pack_pieces(
            _pieces(read(spark, source), tokenizer_folder), capacity=SEQUENCE_TOKENS
        )
    )
