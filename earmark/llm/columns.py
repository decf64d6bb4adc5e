"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def words_of(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside an array function."""
    return transform(array(value), func)[0]


def document_key(*extra_columns: str) -> Column:
    """Build the composite key ``document`` from a row's id and content hash.

    Unlike ``doc_id``, it is never null and distinguishes different texts that share an id.
    """
    return struct("doc_id", xxhash64("text", *extra_columns).alias("content")).alias(
        "document"
    )


def whole_row() -> Column:
    """Nest all input columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def restore_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, replacing any columns of the same name."""
    row = col("row")
    for name, column in new_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")
