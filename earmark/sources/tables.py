"""Versioned result tables with atomic writes, so an interrupted job never exposes partial output.

Every write goes to a new Parquet folder, ``<table>/version=<number>-<full|part>-<token>``, which
becomes visible only once its commit marker exists. A full version supersedes all earlier versions,
and a partial version adds to them. Files are never overwritten or deleted, so writes do not affect
concurrent readers. Versions in a multi-table commit also require a shared commit marker.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from earmark.sources import files
from earmark.sources.scratch import new_scratch_path

# Merges rows from multiple versions, identified by a ``version`` column, into the table's current rows.
MergeFunction = Callable[[DataFrame], DataFrame]

_COMMIT_MARKER = "_COMMITTED"
_SHARED_COMMITS_DIR = "_commits"
_BATCHES_PER_FULL_VERSION = 32


class BatchId(NamedTuple):
    """Identifies a micro-batch by its streaming query id (stable across restarts) and batch number."""

    stream: str
    number: int


class StreamMismatchError(RuntimeError):
    """Raised when a stream's checkpoint does not match its target table."""


def upsert_by_keys(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the most recently written row for each combination of ``keys``."""

    def merge(rows: DataFrame) -> DataFrame:
        columns = [column for column in rows.columns if column != "version"]
        return (
            rows.groupBy(*keys)
            .agg(max_by(struct(*columns), "version").alias("row"))
            .select("row.*")
        )

    return merge


class StoredTable:
    """A versioned Parquet table at ``path``. If ``dated``, each ``as_of`` partition is updated independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        dated: bool = False,
        merge: MergeFunction | None = None,
        schema: StructType | str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._dated = dated
        self._merge = merge
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        return bool(self._versions())

    def replace(
        self, rows: DataFrame, as_of: date | None = None, commit_id: str = ""
    ) -> "StoredTable":
        """Overwrite the table; if dated, only the ``as_of`` partition, or else the partitions present in ``rows``.

        With a ``commit_id`` from ``TableStore.joint_commit``, the change is visible only once that block succeeds.
        """
        return self._commit(rows, "full", self._next_number(), as_of, commit_id)

    def amend(
        self, rows: DataFrame, as_of: date | None = None, commit_id: str = ""
    ) -> "StoredTable":
        """Append ``rows`` as a partial version; the merge function combines them with earlier rows on read."""
        return self._commit(rows, "part", self._next_number(), as_of, commit_id)

    def add_batch(self, rows: DataFrame, batch: BatchId) -> None:
        """Append a micro-batch idempotently, skipping it if the same stream committed it before a restart.

        Tables with a merge function are periodically compacted into a full version to keep reads cheap.
        """
        writer_id = f"stream{batch.stream.replace('-', '')}"
        versions = self._versions()
        next_number = self._next_number()
        if batch.number > next_number or not all(
            version.endswith(f"-{writer_id}") for version in versions
        ):
            raise StreamMismatchError(
                f"{self.path} does not hold the batches before {batch.number} of stream {batch.stream}; "
                "restore the table and its progress together, or start over in a new output folder"
            )
        if batch.number < next_number:
            return
        if self._merge and versions and batch.number % _BATCHES_PER_FULL_VERSION == 0:
            combined = (
                self.read()
                .withColumn("version", lit(0))
                .unionByName(rows.withColumn("version", lit(1)))
            )
            self._commit(self._merge(combined), "full", batch.number, None, writer_id)
        else:
            self._commit(rows, "part", batch.number, None, writer_id)

    def read(self, as_of: date | None = None) -> DataFrame:
        """Return a snapshot of the table, or of its ``as_of`` partition. Later writes do not affect the result."""
        versions_by_partition = self._current(as_of)
        folders = [
            f"{version}/{partition}"
            for partition, versions in versions_by_partition.items()
            for version in versions
        ]
        if not folders:
            if self._schema is None:
                raise FileNotFoundError(f"nothing has been committed to {self.path}")
            return (
                self.spark.range(0)
                .select(lit(None).cast(self._schema).alias("row"))
                .select("row.*")
            )
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is not None:
            reader = reader.schema(self._schema)
        rows = reader.parquet(
            *(files.escape(f"{self.path}/{folder}") for folder in folders)
        )
        if self._merge and any(
            len(versions) > 1 for versions in versions_by_partition.values()
        ):
            rows = self._merge(rows)
        return (
            rows.drop("version")
            if self._schema is None
            else rows.selectExpr(*self._schema.names)
        )

    def location(self) -> str:
        """Return the Parquet path for use as a job input. The table must be undated with one active version."""
        versions = self._current().get("", [])
        if len(versions) != 1:
            raise ValueError(f"{self.path} is not stored in one folder")
        return files.escape(f"{self.path}/{versions[0]}")

    def superseded(self) -> list[str]:
        """Return the version folders that new readers no longer need, for a retention job to delete."""
        active_versions = {
            version for versions in self._current().values() for version in versions
        }
        return [
            f"{self.path}/{version}"
            for version in self._versions()
            if version not in active_versions
        ]

    def _commit(
        self,
        rows: DataFrame,
        version_type: str,
        number: int,
        as_of: date | None,
        writer_id: str,
    ) -> "StoredTable":
        folder = f"{self.path}/version={number:010d}-{version_type}-{uuid.uuid4().hex[:8]}-{writer_id}".rstrip(
            "-"
        )
        if as_of is not None:
            # Write directly to the partition folder so that an empty result still replaces the partition.
            rows.drop("as_of").write.parquet(f"{folder}/as_of={as_of}")
        elif self._dated:
            rows.hint("rebalance", "as_of").write.partitionBy("as_of").parquet(folder)
        else:
            rows.write.parquet(folder)
        files.touch(self.spark, f"{folder}/{_COMMIT_MARKER}")
        self._schema = rows.schema
        return self

    def _inside_versions(self, pattern: str) -> list[list[str]]:
        paths = files.glob_paths(
            self.spark, f"{files.escape(self.path)}/version=*/{pattern}"
        )
        return sorted(path.split("/")[-2:] for path in paths)

    def _versions(self) -> list[str]:
        writer_by_version = {
            version: version.rpartition("-")[2]
            for version, _ in self._inside_versions(_COMMIT_MARKER)
        }
        pending_commits = {
            writer_id
            for writer_id in writer_by_version.values()
            if writer_id.startswith("joint")
        }
        if pending_commits:
            markers = files.glob_paths(
                self.spark,
                f"{files.escape(self.path.rpartition('/')[0])}/{_SHARED_COMMITS_DIR}/*",
            )
            pending_commits -= {marker.rpartition("/")[2] for marker in markers}
        return [
            version
            for version, writer_id in writer_by_version.items()
            if writer_id not in pending_commits
        ]

    def _next_number(self) -> int:
        numbers = (
            int(version.removeprefix("version=").partition("-")[0])
            for version in self._versions()
        )
        return max(numbers, default=-1) + 1

    def _current(self, as_of: date | None = None) -> dict[str, list[str]]:
        """Map each date partition ("" if undated) to its committed versions, starting at the latest full one."""
        committed = set(self._versions())
        if self._dated:
            version_partitions = self._inside_versions(f"as_of={as_of or '*'}")
        else:
            version_partitions = [(version, "") for version in sorted(committed)]
        versions_by_partition = defaultdict(list)
        for version, partition in version_partitions:
            if version in committed:
                if "-full-" in version:
                    versions_by_partition[partition].clear()
                versions_by_partition[partition].append(version)
        return versions_by_partition


class TableStore:
    """Manages a job's tables under one folder, which defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )

    def table(self, name: str, **options) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", **options)

    @contextmanager
    def joint_commit(self) -> Iterator[str]:
        """Yield an id for an atomic multi-table commit. Its writes become visible only when the block succeeds."""
        commit_id = f"joint{uuid.uuid4().hex}"
        yield commit_id
        files.touch(self.spark, f"{self.folder}/{_SHARED_COMMITS_DIR}/{commit_id}")

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` and read it back."""
        return self.table(name).replace(rows).read()

    def read_or_start(
        self, name: str, build_initial_state: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the table ``name``, initializing it with ``build_initial_state`` if it does not exist."""
        table = self.table(name)
        return (
            table.read() if table.exists() else self.save(name, build_initial_state())
        )
