"""Near-duplicate embedding detection within spherical k-means cells (based on Abbas et al., 2023).

Each vector is assigned to several nearby cells to find pairs across cell boundaries, and each pair is counted only
in its lowest shared cell. Pairs are never shuffled: tasks emit only counts and one edge per vector. Exact duplicates
are compared once, and very large groups of near duplicates are linked by the triangle inequality, without pairwise
comparison. Cells are processed in waves to limit disk usage to about one shuffled copy of the vectors at a time.
"""

from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    count,
    desc,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from earmark.functions.sql import named_exprs
from earmark.limits import Limit
from earmark.llm.cells import TILE, tile_cells
from earmark.llm.components import label_components, local_connected_components
from earmark.llm.spherical import SphericalIndex, normalize_rows
from earmark.llm.staging import stage
from earmark.operators.skew import salted_join, estimate_task_count

# Maximum rows shuffled per wave. The number of distinct vectors is used instead if it is larger.
WAVE_ROWS = Limit("waveRows", 200_000)

_DIGEST = "struct(xxhash64(embedding) AS a, xxhash64(0, embedding) AS b)"
_IS_USABLE = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
)
_PLACEMENT_SCHEMA = "struct<cells: array<bigint>, clique: bigint>"
_PAIRS_PER_BATCH = 1 << 19


def group_similar_embeddings(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.999,
    cell_rows: int = 256,
    sample_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Group ``vectors`` (vec_id, embedding) linked by a double-precision cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows directly linked), ``component_id``
    (the smallest id in the connected component) and ``kept`` (whether the row has that id). Pairs below the
    threshold are never linked.

    Centroids are fitted on at most ``sample_rows`` vectors, targeting ``cell_rows`` vectors per primary cell, and
    every row is indexed. The number of cells per vector is increased until sampled pairs exactly at the threshold
    share a cell with probability ``recall``; more similar pairs have higher recall.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked. Only vectors of
    the same dimension are compared. Duplicate rows link to each other. A null id is never the ``component_id`` of a
    group with a non-null id. Other columns are ignored, and empty input produces empty output.
    """
    if (
        not 0 < threshold <= 1
        or not 0 <= recall <= 1
        or min(cell_rows, sample_rows) < 1
    ):
        raise ValueError(
            "need 0 < threshold <= 1, 0 <= recall <= 1, and positive cell_rows and sample_rows"
        )
    hashed = vectors.selectExpr(
        "vec_id", "embedding", f"IF({_IS_USABLE}, {_DIGEST}, NULL) AS digest"
    )
    digests = stage(hashed.selectExpr("vec_id", "digest", "size(embedding) AS width"))
    result = digests.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    valid_rows = digests.dropna(subset="digest")
    dim_counts = valid_rows.groupBy("width").agg(
        *named_exprs(count="count(DISTINCT digest)")
    )
    if most_common := dim_counts.orderBy(desc("count"), "width").first():
        dim, n_distinct = most_common
        index = SphericalIndex.fit(
            _sample(vectors, dim, n_distinct, sample_rows),
            ceil(n_distinct / cell_rows),
            threshold,
            recall,
            seed,
        )
        distinct = (
            vectors.filter(_IS_USABLE)
            .selectExpr("embedding", f"{_DIGEST} AS digest")
            .groupBy("digest")
            .agg(first("embedding").alias("embedding"), count("*").alias("copies"))
        )
        assigned = _assign_cells(distinct, index, dim)
        edges = _find_edges(
            assigned.drop("digest"), threshold, cell_rows * index.probes
        )
        degrees = edges.groupBy("node").agg(F.sum("partners").alias("n_links"))
        nodes = stage(assigned.select("digest", "node").join(degrees, "node"))
        members = stage(
            salted_join(valid_rows.drop("width"), nodes, ["digest"]).drop("digest")
        )
        labelled = label_components(
            members, edges.selectExpr("node AS a", "linked_to AS b"), "vec_id"
        )
        result = result.unionByName(labelled.drop("node"))
    return result.selectExpr("*", "vec_id <=> component_id AS kept")


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_rows(_to_matrix(embeddings).astype(float))


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _sample(vectors: DataFrame, dim: int, n_distinct: int, size: int) -> np.ndarray:
    """Sample the ``size`` distinct vectors with the lowest hashes. Prefiltering keeps the final merge small."""
    candidates = vectors.filter(
        f"size(embedding) = {dim} AND pmod(xxhash64(embedding), {n_distinct}) < {2 * size + 64}"
    )
    distinct = (
        candidates.filter(_IS_USABLE)
        .selectExpr("embedding", f"{_DIGEST} AS digest")
        .dropDuplicates(["digest"])
    )
    return _to_unit_vectors(
        distinct.orderBy("digest.b")
        .limit(size)
        .select("embedding")
        .toArrow()["embedding"]
    )


def _assign_cells(vectors: DataFrame, index: SphericalIndex, dim: int) -> DataFrame:
    """Add ``node``, ``cells`` and ``clique`` columns. Vectors not of dimension ``dim`` share one cell per dimension."""

    def assign_batch(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(embeddings)
        cells = index.cells(unit_vectors)
        cell_lists = pa.ListArray.from_arrays(
            np.arange(0, cells.size + 1, cells.shape[1], np.int32), cells.ravel()
        )
        return pa.StructArray.from_arrays(
            [cell_lists, index.cliques(unit_vectors)], ["cells", "clique"]
        )

    matches_dim = F.size("embedding") == dim
    indexed = vectors.filter(matches_dim).withColumn(
        "found", arrow_udf(assign_batch, _PLACEMENT_SCHEMA)("embedding")
    )
    unindexed = vectors.filter(~matches_dim).selectExpr(
        "*", "array(-bigint(size(embedding))) AS cells", "0L AS clique"
    )
    assigned = indexed.select(*vectors.columns, "found.*").unionByName(unindexed)
    return stage(assigned.withColumn("node", monotonically_increasing_id()))


def _find_edges(vectors: DataFrame, threshold: float, cell_size: int) -> DataFrame:
    """Return edges (node, linked_to, partners) that connect each group. ``partners`` sums to each node's degree."""

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    def compare_wave(wave: int) -> DataFrame:
        wave_tiles = tiles.filter(pmod(xxhash64(*TILE), lit(n_waves)) == wave)
        grouped = wave_tiles.repartition(
            estimate_task_count(vectors, n_rows / n_waves), *TILE
        ).groupBy(*TILE)
        return stage(
            grouped.applyInArrow(compare, "node long, linked_to long, partners long")
        )

    tiles = tile_cells(vectors.withColumn("cell", explode("cells")), cell_size)
    n_rows = tiles.count()
    n_waves = ceil(n_rows / max(vectors.count(), WAVE_ROWS.of(vectors)))
    # Safe to broadcast because the index has a bounded number of anchors.
    cliques = (
        vectors.filter("clique > 0")
        .groupBy("clique")
        .agg(*named_exprs(leader="min(node)", total="sum(copies)"))
    )
    known_edges = vectors.join(broadcast(cliques), "clique", "left").selectExpr(
        "node",
        "coalesce(leader, node) AS linked_to",
        "coalesce(total, copies) - 1 AS partners",
    )
    return reduce(
        DataFrame.unionByName, map(compare_wave, range(n_waves)), stage(known_edges)
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    cell, low_block, high_block = (tile[name][0].as_py() for name in TILE)
    nodes, copies, cliques, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "clique", "block")
    )
    vectors = _to_unit_vectors(tile["embedding"])
    cells = _to_matrix(tile["cells"])
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    right_vectors = vectors[right].T
    row_indices = np.arange(len(tile))
    degrees = np.zeros(len(tile), np.int64)
    roots = row_indices
    batch_size = max(_PAIRS_PER_BATCH // max(len(right), 1), 1)
    for start in range(0, len(left), batch_size):
        batch = left[start : start + batch_size]
        offset = start if low_block == high_block else 0
        a, b = np.divmod(
            np.flatnonzero(vectors[batch] @ right_vectors[:, offset:] >= threshold),
            len(right) - offset,
        )
        a, b = batch[a], right[offset + b]
        is_new = ((a < b) | (low_block != high_block)) & (
            (cliques[a] != cliques[b]) | (cliques[a] == 0)
        )
        for cell_of_a in (column[a] for column in cells.T):
            to_check = np.flatnonzero(is_new & (cell_of_a < cell))
            is_new[to_check] = (cells[b[to_check]] != cell_of_a[to_check, None]).all(
                axis=1
            )
        if is_new.any():
            a, b = a[is_new], b[is_new]
            np.add.at(degrees, np.concatenate([a, b]), copies[np.concatenate([b, a])])
            roots = local_connected_components(
                np.concatenate([row_indices, a]), np.concatenate([roots, b])
            )[1]
    return pa.table(
        {"node": nodes, "linked_to": nodes[roots], "partners": degrees}
    ).filter(degrees > 0)
