"""Apply selections computed on narrow rows to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, explode, expr, lit, sequence

from earmark.llm.columns import restore_row, whole_row

# Cap the bitmap at 2**20 64-bit words, regardless of the number of keys.
_WORD_BITS = 20


def replicate_documents(
    docs: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Replicate each document by its total in ``copy_counts`` (document, copies), keeping the columns of ``docs``."""
    totals = (
        copy_counts.filter("copies > 0")
        .groupBy("document")
        .agg(F.sum("copies").alias("copies"))
    )
    selected = (
        docs.select(whole_row(), key)
        .dropDuplicates(["document"])
        .join(totals, "document")
    )
    return restore_row(selected.select("row", explode(sequence(lit(1), "copies"))))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Filter ``df`` to rows whose 64-bit hash ``key_col`` is in ``keys_df``, allowing false positives.

    Uses a broadcast bitmap of bounded size to prune wide rows before an exact join, without shuffling them.
    """
    word_bits = min(keys_df.count().bit_length(), _WORD_BITS)
    word_idx = expr(f"pmod(shiftright({key_col}, 6), {1 << word_bits})")
    bit_mask = expr(f"shiftleft(1L, int({key_col} & 63))")
    bitmap = keys_df.groupBy(word_idx.alias("bitmap_word")).agg(
        bit_or(bit_mask).alias("bitmap_bits")
    )
    is_set = (col("bitmap_word") == word_idx) & (
        col("bitmap_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(broadcast(bitmap), is_set, "left_semi")
