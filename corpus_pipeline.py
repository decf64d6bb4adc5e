"""Pipeline that turns raw documents into a layout of packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Its output is
written to Parquet and read back by the next stage, so losing an executor recomputes at most part of one stage. All
stages except the last preserve the columns of ``docs``, regardless of name, and return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from earmark.llm import jobs
from earmark.llm.columns import restore_row, whole_row
from earmark.llm.line_templates import drop_recurring_lines
from earmark.llm.mixing import mix_sources
from earmark.llm.simhash import drop_near_duplicates
from earmark.llm.staging import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic content anywhere in their text, using a classifier trained on the corpus labels.

    Null and empty texts have no features and get the same prediction. Duplicate rows are kept or dropped together.
    """
    return jobs.toxicity_model(spark, sf_dir).drop_toxic(docs, jobs.TOXICITY_THRESHOLD)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document that contains them, and update ``n_chars``.

    A document is dropped only if this removes all its words; near-duplicate removal handles what remains of copies.
    Null and empty texts are unchanged, and duplicate rows count as one document.
    """
    # Keep the text out of the struct of passthrough columns so that it is shuffled only once.
    passthrough = whole_row().withField("text", lit(None).cast("string")).alias("row")
    cleaned_df = drop_recurring_lines(docs.select(passthrough, "doc_id", "text"))
    has_content = col("text").rlike(r"\S")
    length_update = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return restore_row(
        cleaned_df.filter((col("n_dropped_lines") == 0) | has_content),
        text=col("text"),
        **length_update
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest id in each group of near duplicates.

    Identical rows count as duplicates, as do all texts without words, including nulls.
    """
    return drop_near_duplicates(docs, **jobs.SIMHASH_OPTIONS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share of words.

    A document sampled twice appears as two identical rows. Null and empty texts have zero weight.
    """
    return mix_sources(docs, **jobs.MIX_OPTIONS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into training sequences. Long texts are split; a null text is one token."""
    return jobs.packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = jobs.read(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
