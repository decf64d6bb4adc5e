"""Small test corpora and shared helpers. All texts are synthetic, including the garbled ones."""

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = "row document words place line node size copies key score kept dropped weight rank pos col owner".split()


def make_random_text(seed: Hashable, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghiklmnoprstu", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in words(text)]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long texts, duplicates, and an ID with two texts."""
    return [
        (9001, None, "odd"),
        (9002, "", "odd"),
        (9003, " \t\n\x0b\x0c\r", None),
        (9004, "One", None),
        (9005, "ÉCOLE İstanbul\u00a0no break \x1c 😀 END", "odd"),
        (9006, make_random_text("long", 70_000), "odd"),
        *[(9007, make_random_text("repeated", 30), "odd")] * 3,
        (9008, make_random_text("first text", 30), "odd"),
        (9008, make_random_text("second text", 30), "odd"),
        (None, make_random_text("nameless", 30), "odd"),
        (-(2**63), make_random_text("lowest id", 30), "odd"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding columns whose names conflict or need quoting."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_columns = (lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "a.b c"])
    return spark.createDataFrame(table).coalesce(3).select("*", *extra_columns)


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def min_id_per_component(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
