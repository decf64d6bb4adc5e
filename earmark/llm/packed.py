"""Shuffle integer tables as compressed payloads, for workloads with one entry per corpus token.

A table is an int64 array of shape (columns, entries). A payload (the ``parcel`` column) holds entries for one route,
a numbered shuffle destination. Each entry takes a few bytes, whereas one Spark row per entry would take several
times the size of the text.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from math import isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from earmark.llm.batches import run_starts
from earmark.operators.skew import estimate_task_count

PAYLOAD_SCHEMA = "route long, parcel binary"

_HEADER = "<5q"
# Values at or above this are assumed to be hashes or floats, which compress only when the whole value repeats.
_WIDE_VALUE_THRESHOLD = 1 << 48
_ENTRIES_PER_PAYLOAD = 1 << 16
_ENTRIES_PER_CHUNK = 1 << 16
_ENTRIES_PER_RELAY = 1_000_000
_ENTRIES_PER_MERGE = 1_500_000
# Starting a Python task costs about as much as processing a route, so each task processes several sequentially.
_ROUTES_PER_TASK = 4


@dataclass(frozen=True)
class Routes:
    """A set of ``count`` numbered shuffle destinations for table entries.

    Splitting a table across more than ``fan_out`` routes would produce payloads that are mostly overhead. In that
    case entries are shuffled in two stages, first to a group of routes and then to their final route, so each
    stage has a fan-out of only the square root of ``count``. The same entries are delivered either way.
    """

    count: int
    fan_out: int

    @property
    def _per_bundle(self) -> int:
        return isqrt(self.count) if self.count > self.fan_out else 1

    def send(self, table: np.ndarray, routes: np.ndarray) -> pa.RecordBatch:
        """Pack ``table`` into payloads for ``deliver``. Must be called inside a Spark task."""
        if self._per_bundle == 1:
            return pack(table, routes)
        offsets = routes % self._per_bundle
        # Salt each route group with the source partition id, which is stable across task retries.
        return pack(
            np.vstack([table, offsets]),
            routes - offsets + TaskContext.get().partitionId() % self._per_bundle,
        )

    def forward(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Prepare delivered payloads for another shuffle to the same routes, skipping deserialization if possible."""
        if self._per_bundle == 1:
            return (batch.select(["route", "parcel"]) for batch in batches)
        groups = read_payload_groups(batches, "route")
        return (
            self.send(table, np.full(table.shape[1], route))
            for (route,), tables in groups
            for table in tables
        )

    def deliver(self, payloads: DataFrame, *sort_cols: str) -> DataFrame:
        """Repartition payloads by route and sort each route's payloads by ``sort_cols``."""
        num_tasks = estimate_task_count(
            payloads, 0, self.count / (2 * _ROUTES_PER_TASK)
        )
        group_size = self._per_bundle

        def shuffle_by_route(df: DataFrame) -> DataFrame:
            # Assign routes to partitions round-robin to spread them evenly across tasks.
            return df.repartitionById(
                num_tasks, col("route").cast("int")
            ).sortWithinPartitions("route", *sort_cols)

        def relay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (salted_route, *sort_values), tables in read_payload_groups(
                batches, "route", *sort_cols
            ):
                for table in coalesce_tables(tables, _ENTRIES_PER_RELAY):
                    table = table.take(np.argsort(table[0], kind="stable"), axis=1)
                    repacked = pack(
                        table[:-1], salted_route - salted_route % group_size + table[-1]
                    )
                    columns = [
                        *repacked.columns,
                        *(pa.repeat(value, len(repacked)) for value in sort_values),
                    ]
                    yield pa.record_batch(columns, [*repacked.column_names, *sort_cols])

        if group_size > 1:
            payloads = shuffle_by_route(payloads).mapInArrow(
                relay, payloads.schema.toNullable()
            )
        return shuffle_by_route(payloads)


def pack(table: np.ndarray, routes: np.ndarray) -> pa.RecordBatch:
    """Serialize ``table`` into payloads grouped by route.

    Callers should sort ``table`` by its first column: keys are run-length encoded, and a run is never split
    across a route's payloads.
    """
    order = np.argsort(
        routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
    )
    routes = routes[order]
    runs = run_starts(routes, table[0, order])
    splits = runs[run_starts(routes[runs], runs // _ENTRIES_PER_PAYLOAD)]
    payloads = [
        serialize_table(table.take(order[start:end], axis=1))
        for start, end in pairwise([*splits, len(order)])
    ]
    return pa.record_batch(
        {
            "route": routes[splits].astype(np.int64),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def deserialize_table(payload: bytes) -> np.ndarray:
    num_cols, num_entries, num_runs, num_wide, num_planes = struct.unpack_from(
        _HEADER, payload
    )
    values = np.empty(2 * num_runs + (num_cols - 1) * num_entries, np.int64)
    narrow = np.zeros((len(values) - num_wide, 8), np.uint8)
    mask_size = -(-len(values) // 8)
    content_size = 8 * num_wide + num_planes * len(narrow) + mask_size
    content = np.frombuffer(
        pa.decompress(payload[struct.calcsize(_HEADER) :], content_size, "zstd"),
        np.uint8,
    )
    for byte_idx, plane in enumerate(
        content[8 * num_wide : -mask_size].reshape(num_planes, len(narrow))
    ):
        narrow[:, byte_idx] = plane
    is_wide = np.unpackbits(content[-mask_size:], count=len(values)).view(bool)
    values[np.flatnonzero(is_wide)] = content[: 8 * num_wide].view(np.int64)
    values[np.flatnonzero(~is_wide)] = narrow.view(np.int64).ravel()
    return np.vstack(
        [
            np.repeat(values[:num_runs], values[num_runs : 2 * num_runs]),
            values[2 * num_runs :].reshape(-1, num_entries),
        ]
    )


def serialize_table(table: np.ndarray) -> bytes:
    num_cols, num_entries = table.shape
    runs = run_starts(table[0])
    values = np.concatenate(
        [table[0, runs], np.diff(runs, append=num_entries), *table[1:]]
    )
    is_wide = values.view(np.uint64) >= _WIDE_VALUE_THRESHOLD
    wide = values.compress(is_wide)
    narrow = values.compress(~is_wide)
    num_planes = -(-int(narrow.max(initial=0)).bit_length() // 8)
    # Group bytes by significance, so the high bytes of small values compress to almost nothing.
    planes = narrow.view(np.uint8).reshape(-1, 8).T[:num_planes]
    content = np.concatenate([wide.view(np.uint8), *planes, np.packbits(is_wide)])
    header = struct.pack(
        _HEADER, num_cols, num_entries, len(runs), len(wide), num_planes
    )
    return header + pa.compress(content, "zstd", asbytes=True)


def read_payload_groups(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[tuple, Iterator[np.ndarray]]]:
    """Group consecutive payloads by ``key_cols``, yielding each key and its entries in chunks of bounded size."""
    rows = (
        (tuple(key), payload)
        for batch in batches
        for *key, payload in zip(
            *(batch[name].to_pylist() for name in key_cols), batch["parcel"]
        )
    )
    for key, group in groupby(rows, itemgetter(0)):
        yield key, coalesce_tables(
            deserialize_table(payload.as_py()) for _, payload in group
        )


def coalesce_tables(
    tables: Iterable[np.ndarray], chunk_size: int = _ENTRIES_PER_CHUNK
) -> Iterator[np.ndarray]:
    """Concatenate small tables into chunks of about ``chunk_size`` entries."""
    buffer, num_entries = [], 0
    for table in tables:
        buffer.append(table)
        num_entries += table.shape[1]
        if num_entries >= chunk_size:
            chunk = np.hstack(buffer)
            buffer = []
            num_entries = 0
            yield chunk
    if buffer:
        yield np.hstack(buffer)


def sum_by_key(
    table: np.ndarray, num_keys: int, nearly_sorted: bool = False
) -> np.ndarray:
    """Group entries by the first ``num_keys`` columns and sum the remaining columns.

    The result is sorted by the sum of the key columns. That sum must uniquely identify a key, as it does for
    a 64-bit hash combined with small integers.
    """
    # A stable sort takes advantage of runs that are already sorted.
    table = table.take(
        np.argsort(table[:num_keys].sum(axis=0), stable=nearly_sorted), axis=1
    )
    runs = run_starts(*table[:num_keys])
    return np.vstack(
        [
            table[:num_keys].take(runs, axis=1),
            np.add.reduceat(table[num_keys:], runs, axis=1),
        ]
    )


def sum_stream_by_key(tables: Iterable[np.ndarray], num_keys: int) -> np.ndarray:
    """Apply ``sum_by_key`` to a stream, keeping only the per-key totals and a bounded buffer in memory."""
    chunks = coalesce_tables(tables, _ENTRIES_PER_MERGE)
    return reduce(
        lambda acc, chunk: sum_by_key(np.hstack([acc, chunk]), num_keys),
        chunks,
        sum_by_key(next(chunks), num_keys),
    )
