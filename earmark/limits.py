"""Size thresholds that control how work is partitioned into tasks.

No limit drops data or changes an exact result: exceeding one switches to another execution strategy with the same
output. Approximate searches always use the index, so their results depend on its cell and tile layout.
Every limit can be set in the session config as ``spark.earmark.<name>``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    name: str
    default: int

    @property
    def key(self) -> str:
        return f"spark.earmark.{self.name}"

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        value = int(df.sparkSession.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Maximum number of hot keys to broadcast; longer lists use a shuffle join.
BROADCAST_KEYS = Limit("broadcastKeys", 100_000)
# Rows per side of a salt bucket. A join key is salted if it produces more rows than the square of this value.
JOIN_ROWS = Limit("joinRows", 1_024)
# Maximum rows of a window partition to sort in one task; larger ones are range-partitioned.
WINDOW_ROWS = Limit("windowRows", 500_000)
# Maximum vectors per side of a distance tile; larger inputs are split into several tiles.
TILE_ROWS = Limit("tileRows", 16_384)
# Maximum tracks per listener to cluster in one task; above this, clustering is distributed.
FIT_ROWS = Limit("fitRows", 50_000)
# Maximum tracks per cell of the spatial index. A probe is shuffled once for each cell that it searches.
CELL_ROWS = Limit("cellRows", 262_144)
# Maximum depth of one index tree; a deeper index uses several layers of trees.
TREE_LEVELS = Limit("treeLevels", 12)
# Maximum probes that an exact search broadcasts, at up to 50 KB each, instead of building an index.
# At about this many, computing their distances to a track costs as much as shuffling the track into a cell.
DIRECT_PROBES = Limit("directProbes", 8_192)
# Maximum neighbouring centroids and heard tracks attached to a centroid during a search;
# matches that the omitted ones could affect are verified afterwards.
PROBE_MAX_COMPETITORS = Limit("probeRivals", 128)
PROBE_MAX_HEARD_TRACKS = Limit("probeHeard", 1_024)
