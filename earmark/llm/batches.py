"""Helpers for processing Arrow batches inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from earmark.llm.columns import text_or_empty

BATCH_BYTES = 4_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default is 64 MB, and the executor and its Python worker each hold several copies of a batch.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, str(BATCH_BYTES))


def map_texts(
    func: Callable[[bytes], object], return_type: pa.DataType, column: str = "text"
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text in an Arrow UDF, treating null as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], return_type)

    return arrow_udf(apply, from_arrow_type(return_type))(
        text_or_empty(column).cast("binary")
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of ``text``, which must not be null. Texts are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        starts = run_starts((np.cumsum(lengths) - lengths) // target_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]
    # Python workers are reused across tasks, and Arrow's allocator would otherwise retain this task's peak memory.
    pa.default_memory_pool().release_unused()
