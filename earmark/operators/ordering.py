"""Row numbering, lead/lag and top-N operations that scale to groups of any size.

An ``order`` argument is a list of SQL expressions, all sorted ascending.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from earmark import limits
from earmark.operators.skew import GroupSizes, broadcast_if_small, estimate_task_count
from earmark.sources.scratch import checkpoint


def _over_clause(group_cols: Sequence[str], order: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order)})"


def top_per_group(
    frame: DataFrame, group_cols: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group with a 1-based ``rank``. Spark limits groups before the shuffle."""
    return frame.selectExpr(
        "*", f"row_number() {_over_clause(group_cols, order)} AS rank"
    ).filter(f"rank <= {count}")


def number_all(frame: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 0-based row number as the bigint column ``name``, avoiding a single-partition sort."""
    num_partitions = estimate_task_count(frame, frame.count())
    sort_keys = [expr(key) for key in order]
    partitioned = frame.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    # The ids are consecutive within a partition. Checkpoint so that both passes below see the same values.
    partitioned = checkpoint(
        partitioned.selectExpr(
            "*", "spark_partition_id() range_id", "monotonically_increasing_id() serial"
        )
    )
    offsets, rows_before = {0: 0}, 0
    for range_id, min_serial, row_count in sorted(
        partitioned.groupBy("range_id").agg(F.min("serial"), F.count("*")).collect()
    ):
        offsets[range_id], rows_before = (
            rows_before - min_serial,
            rows_before + row_count,
        )
    offset_expr = f"array({', '.join(f'{offsets.get(range_id, 0)}L' for range_id in range(max(offsets) + 1))})[range_id]"
    return partitioned.selectExpr(*frame.columns, f"serial + {offset_expr} AS {name}")


@dataclass(frozen=True)
class Ordering:
    """Orders rows within groups, using a window if all groups are small and ``ranges`` range partitions otherwise."""

    group: list[str]
    ranges: int | None

    @classmethod
    def within(cls, frame: DataFrame, group_cols: Sequence[str]) -> "Ordering":
        """Choose a strategy from the group sizes of ``frame``. It is also valid for any subset of its rows."""
        sizes = GroupSizes.measure(frame, group_cols, limits.WINDOW_ROWS.of(frame))
        return cls(
            list(group_cols),
            None if sizes.oversized is None else estimate_task_count(frame, sizes.rows),
        )

    def number(self, frame: DataFrame, order: Sequence[str], name: str) -> DataFrame:
        """Add a 0-based row number within each group as the bigint column ``name``."""
        if self.ranges is None:
            return frame.selectExpr(
                "*", f"row_number() {_over_clause(self.group, order)} - 1L AS {name}"
            )
        # Range boundaries are randomly sampled. Checkpoint so that both passes below see the same partitions.
        partitioned = frame.repartitionByRange(
            self.ranges, *self.group, *map(expr, order)
        )
        partitioned = checkpoint(
            partitioned.selectExpr("*", "spark_partition_id() AS range_id")
        )
        window_keys = [*self.group, "range_id"]
        numbered = partitioned.selectExpr(
            "*", f"row_number() {_over_clause(window_keys, order)} - 1L AS in_range"
        )
        return numbered.join(
            self._offsets(partitioned), window_keys, "left"
        ).selectExpr(*frame.columns, f"coalesce(rows_before, 0) + in_range AS {name}")

    def _offsets(self, partitioned: DataFrame) -> DataFrame:
        """Count each group's rows in preceding partitions.

        Only one group can span a partition boundary, so the result has at most one row per partition.
        """
        counts = partitioned.groupBy(*self.group, "range_id").count()
        rows_before_expr = f"sum(count) {_over_clause(self.group, ['range_id'])} - count AS rows_before"
        offsets = counts.selectExpr(*self.group, "range_id", rows_before_expr).filter(
            "rows_before > 0"
        )
        return broadcast_if_small(offsets, self.ranges)

    def neighbour(
        self, frame: DataFrame, order: Sequence[str], value: str, offset: int, name: str
    ) -> DataFrame:
        """Add the lead of ``value`` (lag if ``offset`` is negative) as column ``name``, null if no such row exists."""
        if self.ranges is None:
            shift_expr = (
                f"lead({value}, {offset})" if offset > 0 else f"lag({value}, {-offset})"
            )
            return frame.selectExpr(
                "*", f"{shift_expr} {_over_clause(self.group, order)} AS {name}"
            )
        numbered = checkpoint(self.number(frame, order, "place"))
        shifted = numbered.selectExpr(
            *self.group, f"place - ({offset}) AS place", f"{value} AS {name}"
        )
        return numbered.join(shifted, [*self.group, "place"], "left").select(
            *frame.columns, name
        )
