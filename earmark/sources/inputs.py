"""Read the input tables with their declared schemas, in batch or streaming mode."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from earmark.schemas import CATALOG_TABLES, TABLE_SCHEMAS
from earmark.sources import files

# A directory containing ``<table>.parquet`` for each table, or a mapping of table name to path or glob.
Source = str | Mapping[str, str]

# SQL literals, by data type, that mark a missing column. Each lies outside the range of real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010fffd absent'",
    "bigint": "-9223372036854775783L",
    "double": "-1.797693134862E308D",
}


class MissingColumnError(ValueError):
    """Raised when a Parquet file is missing a column declared in its table's schema."""


def table_path(source: Source, name: str) -> str:
    if not isinstance(source, Mapping):
        return f"{str(source).rstrip('/')}/{name}.parquet"
    if name not in source:
        raise ValueError(
            f"this job reads the table {name}, but no location was given for it"
        )
    return str(source[name])


def _is_json_lines(path: str) -> bool:
    """Return whether ``path`` is JSON Lines, as written by simple crawlers. All other inputs are Parquet."""
    return path.rstrip("}").endswith((".json", ".jsonl"))


def _load(
    reader: DataFrameReader | DataStreamReader, name: str, path: str
) -> DataFrame:
    if _is_json_lines(path):
        return reader.schema(TABLE_SCHEMAS[name]).json(path, mode="FAILFAST")
    return reader.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with its declared schema, resolving columns by name and ignoring undeclared ones."""
    return _load(spark.read, name, _get_validated_path(spark, source, name))


def _get_validated_path(spark: SparkSession, source: Source, name: str) -> str:
    """Return the table's path, raising if an upstream catalog Parquet file is missing a declared column.

    Spark would fill a missing column with nulls, making every track in the file look incomplete. To detect
    this, each column gets a sentinel default that never occurs in real data. Executors skip valid files
    using the min/max statistics in their footers, so filtering for the sentinels reads almost no data.
    """
    path = table_path(source, name)
    if name not in CATALOG_TABLES or _is_json_lines(path):
        return path
    fields = StructType.fromDDL(TABLE_SCHEMAS[name]).fields
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in fields
    }
    for field in fields:
        field.metadata = {"EXISTS_DEFAULT": sentinels[field.name]}
    missing_columns_sql = ", ".join(
        f"IF({column} = {value}, '{column}', NULL)"
        for column, value in sentinels.items()
    )
    df = spark.read.schema(StructType(fields)).parquet(path)
    df = df.filter(
        " OR ".join(f"{column} = {value}" for column, value in sentinels.items())
    )
    if violation := df.selectExpr(
        "_metadata.file_path", f"concat_ws(', ', {missing_columns_sql})"
    ).first():
        raise MissingColumnError(
            f"{name}: {unquote(violation[0])} lacks the declared columns {violation[1]}"
        )
    return path


def read_stream(
    spark: SparkSession, source: Source, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, with at most ``files_per_batch`` files per micro-batch if set."""
    path = _get_validated_path(spark, source, name)
    if files.is_file(spark, path):
        # The streaming file source only accepts directories and globs, so wrap a single file in a glob.
        directory, separator, filename = path.rpartition("/")
        path = f"{directory}{separator}{{{filename}}}"
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load(reader, name, path)
