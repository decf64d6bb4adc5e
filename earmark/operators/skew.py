"""Handle data skew by splitting hot keys into parts of bounded size.

These operators first count rows per key, which uses map-side aggregation, and then salt only
the hot keys. Inputs are therefore read twice, so pass table scans or checkpointed DataFrames.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earmark import limits
from earmark.functions.sql import named_exprs
from earmark.sources.scratch import checkpoint

# Maps a tile's left and right tables to result rows, or to None for an empty result.
TileFunction = Callable[[pa.Table, pa.Table], pa.Table | None]

_TILE_COLUMNS = ("left_part", "right_part", "left_parts", "right_parts")
_ROWS_PER_TASK = 100_000
# Tiles are hash-partitioned; extra tasks make it unlikely that one task gets several full tiles.
_TASKS_PER_TILE = 2
_MAX_TASKS = 50_000
# Approximate number of rows a join processes in the time a tile function processes one.
_JOIN_FANOUT_FACTOR = 20


def prepare_skew_join_lookup(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate with one row per key before joining it to a potentially skewed DataFrame.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which is not the case for an aggregate already partitioned by the join key.
    """
    return checkpoint(lookup_df)


def broadcast_if_small(keys_df: DataFrame, num_keys: int) -> DataFrame:
    """Add a broadcast hint if ``num_keys`` is within the broadcast limit; otherwise prepare for a shuffle join."""
    return (
        broadcast(keys_df)
        if num_keys <= limits.BROADCAST_KEYS.of(keys_df)
        else prepare_skew_join_lookup(keys_df)
    )


def prefilter_by_join_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` for a join, without shuffling it, using a broadcast Bloom filter on ``key`` in ``keys_df``.

    All matching rows are kept. The filter's size is bounded, so false positives increase with the number of keys.
    """
    word_index = f"pmod(xxhash64({key}), {limits.BROADCAST_KEYS.of(df)})"
    bitmask = " | ".join(
        f"shiftleft(1L, shiftright(hash({key}), {shift}) & 63)" for shift in (0, 6, 12)
    )
    bloom_filter = keys_df.groupBy(*named_exprs(filter_word=word_index)).agg(
        *named_exprs(filter_bits=f"bit_or({bitmask})")
    )
    return df.join(
        broadcast(bloom_filter),
        expr(f"filter_word = {word_index} AND (~filter_bits & ({bitmask})) = 0"),
        "semi",
    )


def estimate_task_count(df: DataFrame, num_rows: float, full_tiles: float = 0) -> int:
    """Estimate the task count for compute-heavy work that Spark would over-coalesce based on byte size."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism, num_rows / _ROWS_PER_TASK, full_tiles * _TASKS_PER_TILE
    )
    return min(ceil(num_tasks), _MAX_TASKS)


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    num_tasks: int,
    func: TileFunction,
    schema: StructType | str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func`` to each group that has left rows. Group sizes must be bounded."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def process_cogroup(left_table, right_table):
        result = func(left_table, right_table) if left_table.num_rows else None
        if result is None:
            return arrow_schema.empty_table()
        return result.select(arrow_schema.names).cast(arrow_schema)

    def group_by_keys(df: DataFrame):
        # toDF assigns new attribute IDs, avoiding ambiguous columns when both sides derive from one DataFrame.
        return df.toDF(*df.columns).repartition(num_tasks, *keys).groupBy(*keys)

    return (
        group_by_keys(left)
        .cogroup(group_by_keys(right))
        .applyInArrow(process_cogroup, schema)
    )


@dataclass(frozen=True)
class GroupSizes:
    """A DataFrame's row count and any ``oversized`` groups, with the number of ``parts`` each needs."""

    keys: list[str]
    rows: int
    oversized: DataFrame | None

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str], limit: int) -> "GroupSizes":
        sizes = df.groupBy(*keys).count()
        num_rows, num_oversized = sizes.selectExpr(
            "sum(count)", f"count_if(count > {limit})"
        ).first()
        oversized = sizes.where(f"count > {limit}").selectExpr(
            *keys, f"int(ceil(count / {limit})) AS parts"
        )
        return cls(
            list(keys),
            num_rows or 0,
            broadcast_if_small(oversized, num_oversized) if num_oversized else None,
        )

    def split(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Add each group's number of ``parts`` and assign each row a ``part`` by hashing ``salt_col``."""
        if self.oversized is None:
            return df.selectExpr("*", "1 AS parts", "0 AS part")
        sized_df = df.join(self.oversized, self.keys, "left").fillna({"parts": 1})
        return sized_df.selectExpr(
            "*", f"int(pmod(xxhash64({salt_col}), parts)) AS part"
        )


@dataclass(frozen=True)
class TileInput:
    """One side of a tiled operation, split into parts of about ``limit`` rows.

    Rows with equal values in the ``together`` columns go to the same part. If ``frame`` is expensive to read,
    pass ``sizes`` to be counted instead: the key columns and a ``count`` that sums to at least each key's row count.
    """

    frame: DataFrame
    limit: int
    together: Sequence[str] = ()
    sizes: DataFrame | None = None

    def counts(self, keys: Sequence[str]) -> DataFrame:
        return (
            self.frame.selectExpr(*keys, "1 AS count")
            if self.sizes is None
            else self.sizes
        )

    def part(self, num_parts: str | int) -> str:
        """Return SQL that hashes a row into one of ``num_parts`` parts."""
        # The input partition ID spreads out exact duplicates. Unlike rand(), it is stable across task retries.
        salt = self.together or [
            *(f"`{column}`" for column in self.frame.columns),
            "spark_partition_id()",
        ]
        return f"IF({num_parts} = 1, 0, int(pmod(xxhash64({', '.join(salt)}), {num_parts})))"

    def parts_for(self, num_rows: int) -> int:
        return max(ceil(num_rows / self.limit), 1)

    def place(self, sized_df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Salt each row into one part of ``side`` and replicate it across all parts of ``other_side``."""
        salted_df = sized_df.selectExpr(
            "*", f"{self.part(f'{side}_parts')} AS {side}_part"
        )
        return salted_df.selectExpr(
            "*", f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part"
        )


@dataclass(frozen=True)
class Tiles:
    """Two DataFrames salted so that each left/right row pair with equal keys is in exactly one bounded-size tile.

    A non-skewed key maps to one tile. A hot key maps to a grid of ``left_parts`` by ``right_parts`` tiles.
    """

    left: DataFrame
    right: DataFrame
    tile: list[str]
    # Total rows on both sides after replication, and the number of row pairs in units of a full tile.
    rows: float
    full_tiles: float
    left_is_split: bool
    right_is_split: bool
    # Left row count before replication, and the largest left row count for a single key.
    left_rows: int
    largest_left: int

    @classmethod
    def by_key(
        cls, left: TileInput, right: TileInput, keys: Sequence[str], pairs: int = 0
    ) -> "Tiles":
        """Build tiles per key. A part may exceed its row limit if its tiles have at most ``pairs`` row pairs."""

        def build_parts_expr(count_col: str, limit: int, other_count_col: str) -> str:
            return f"int(greatest(ceil({count_col} / greatest({limit}, {pairs} / greatest({other_count_col}, 1))), 1))"

        key_stats = (
            left.counts(keys)
            .selectExpr(*keys, "count AS l", "0 AS r")
            .unionByName(right.counts(keys).selectExpr(*keys, "0 AS l", "count AS r"))
            .groupBy(*keys)
            .agg(*named_exprs(l="double(sum(l))", r="double(sum(r))"))
            .select(
                "*",
                *named_exprs(
                    left_parts=build_parts_expr("l", left.limit, "r"),
                    right_parts=build_parts_expr("r", right.limit, "l"),
                ),
            )
        )
        is_hot = "left_parts > 1 OR right_parts > 1"
        totals = key_stats.selectExpr(
            f"count_if({is_hot}) AS hot_keys",
            "count_if(left_parts > 1) > 0 AS left_is_split",
            "count_if(right_parts > 1) > 0 AS right_is_split",
            "coalesce(sum(l * right_parts + r * left_parts), 0) AS moved",
            "coalesce(sum(l * r), 0) AS pairs",
            "bigint(coalesce(sum(l), 0)) AS left_rows",
            "bigint(coalesce(max(l), 0)) AS largest_left",
        ).first()
        hot_keys_df = key_stats.where(is_hot).selectExpr(
            *(f"{key} AS hot_{key}" for key in keys), *_TILE_COLUMNS[2:]
        )
        if totals.hot_keys:
            hot_keys_df = broadcast_if_small(checkpoint(hot_keys_df), totals.hot_keys)

        def assign_tiles(
            tile_input: TileInput, side: str, other_side: str
        ) -> DataFrame:
            if not totals.hot_keys:
                single_tile_exprs = (
                    "0 AS left_part",
                    "0 AS right_part",
                    "1 AS left_parts",
                    "1 AS right_parts",
                )
                return tile_input.frame.selectExpr("*", *single_tile_exprs)
            join_condition = expr(" AND ".join(f"{key} <=> hot_{key}" for key in keys))
            sized_df = tile_input.frame.join(hot_keys_df, join_condition, "left")
            sized_df = sized_df.drop(*(f"hot_{key}" for key in keys)).fillna(
                {"left_parts": 1, "right_parts": 1}
            )
            return tile_input.place(sized_df, side, other_side)

        return cls(
            assign_tiles(left, "left", "right"),
            assign_tiles(right, "right", "left"),
            [*keys, "left_part", "right_part"] if totals.hot_keys else list(keys),
            totals.moved,
            totals.pairs / (left.limit * right.limit),
            totals.left_is_split,
            totals.right_is_split,
            totals.left_rows,
            totals.largest_left,
        )

    @classmethod
    def unkeyed(
        cls, left: TileInput, right: TileInput, left_rows: int, right_rows: int
    ) -> "Tiles":
        """Tile the cross product of two DataFrames of known size, for a function that returns few rows per tile."""
        right_parts = right.parts_for(right_rows)
        parts_for_parallelism = min(
            estimate_task_count(left.frame, 0) // right_parts, left_rows // 64
        )
        left_parts = max(left.parts_for(left_rows), parts_for_parallelism)
        select_exprs = (
            "*",
            f"{left_parts} AS left_parts",
            f"{right_parts} AS right_parts",
        )
        return cls(
            left.place(left.frame.selectExpr(*select_exprs), "left", "right"),
            right.place(right.frame.selectExpr(*select_exprs), "right", "left"),
            ["left_part", "right_part"],
            left_rows * right_parts + right_rows * left_parts,
            left_rows / left.limit * right_parts,
            left_parts > 1,
            right_parts > 1,
            left_rows,
            left_rows,
        )

    def apply(
        self, func: TileFunction, schema: StructType | str, *, once: bool = False
    ) -> DataFrame:
        """Apply ``func`` to every tile that has left rows.

        With ``once``, each left row is paired with only the first part of the right side. Use this for
        functions that can compute a valid bound from any subset of the right side.
        """
        left, right = (
            df.where("right_part = 0") if once else df for df in (self.left, self.right)
        )
        return apply_to_cogroups(
            left,
            right,
            self.tile,
            estimate_task_count(left, self.rows, self.full_tiles),
            func,
            schema,
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    right_sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting keys that are skewed on either or both sides.

    Spark's built-in skew handling is based on input bytes, so it misses skew caused by join fan-out.
    If given, ``right_sizes`` is counted instead of the right side; see ``TileInput``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"salted_join supports inner and left joins, not {how}")
    limit = limits.JOIN_ROWS.of(left)
    right_input = TileInput(right.dropna(subset=list(keys)), limit, sizes=right_sizes)
    tiles = Tiles.by_key(TileInput(left, limit), right_input, keys, pairs=limit * limit)
    num_joined_rows = tiles.full_tiles * limit * limit
    if not (
        tiles.left_is_split
        or tiles.right_is_split
        or num_joined_rows > _JOIN_FANOUT_FACTOR * tiles.rows
    ):
        return left.join(right, list(keys), how)
    num_tasks = estimate_task_count(
        left, (tiles.rows + num_joined_rows) / _JOIN_FANOUT_FACTOR
    )
    salted_right = tiles.right.drop("left_parts", "right_parts").withColumn(
        "is_partner", lit(True)
    )
    joined_df = tiles.left.repartition(num_tasks, *tiles.tile).join(
        salted_right.repartition(num_tasks, *tiles.tile), tiles.tile, how
    )
    # A key with multiple right parts has a match in at least one, so drop the unmatched rows from its empty parts.
    return joined_df.where("is_partner OR right_parts = 1").drop(
        "is_partner", *_TILE_COLUMNS
    )
