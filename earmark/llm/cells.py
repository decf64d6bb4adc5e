"""Split the pairwise comparisons within each index cell into tiles of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from earmark.limits import Limit
from earmark.llm.staging import stage
from earmark.operators.skew import broadcast_if_small

# Maximum rows of a cell to compare as one block; larger cells are split into blocks of about this size.
BLOCK_ROWS = Limit("cellBlockRows", 2_048)

TILE = ("cell", "low_block", "high_block")


def tile_cells(members_df: DataFrame, expected_cell_rows: int = 0) -> DataFrame:
    """Assign ``members_df`` (cell, clique, node, ...) to tiles so that exactly one tile covers each pair in a cell.

    A tile, identified by the ``TILE`` columns, covers the pairs between two blocks, or within one block if both
    are the same; ``block`` is the row's own block. A cell within the size limit is a single block. Members of the
    same non-zero ``clique`` are already known to be connected, so oversized cells get no tiles for those pairs.
    The number of cliques must be small. ``members_df`` is read more than once. The block size increases when
    ``expected_cell_rows`` is so large that most cells would be split, since each extra block replicates the cell.
    """
    limit = BLOCK_ROWS.of(members_df) * (
        1 + 2 * expected_cell_rows // BLOCK_ROWS.default
    )
    oversized_df = stage(
        members_df.groupBy("cell").count().filter(f"count > {limit}").select("cell")
    )
    n_oversized = oversized_df.count()
    if not n_oversized:
        return members_df.selectExpr(
            "*", "0L AS block", "0L AS low_block", "0L AS high_block"
        )
    block_counts_df = (
        members_df.join(
            broadcast_if_small(oversized_df, n_oversized), "cell", "left_semi"
        )
        .groupBy("cell", "clique")
        .agg(expr(f"ceil(count(*) / {limit}) AS blocks"))
        .groupBy("cell")
        .agg(expr("map_from_entries(collect_list(struct(clique, blocks))) AS blocks"))
    )
    block_expr = "IF(blocks IS NULL, 0L, shiftleft(bigint(clique), 32) + pmod(xxhash64(node), blocks[clique]))"
    return (
        members_df.join(
            broadcast_if_small(stage(block_counts_df), n_oversized), "cell", "left"
        )
        .selectExpr(
            "*",
            f"{block_expr} AS block",
            "explode_outer(blocks) AS (other_clique, other_blocks)",
        )
        .filter("other_clique IS NULL OR clique = 0 OR clique != other_clique")
        .selectExpr("*", "explode_outer(sequence(0L, other_blocks - 1)) AS other_part")
        .selectExpr(
            "*",
            "coalesce(shiftleft(bigint(other_clique), 32) + other_part, 0L) AS other",
        )
        .selectExpr(
            *members_df.columns,
            "block",
            "least(block, other) low_block",
            "greatest(block, other) high_block",
        )
    )
