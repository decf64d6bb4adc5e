"""Detect near-duplicate texts with SimHash, using the bit counts of fingerprint segments to find candidates.

Flipping a bit changes the bit count of one segment by one, so the Manhattan distance between two
fingerprints' count vectors never exceeds their Hamming distance. The vectors are range-joined on grids,
and only the candidate pairs in range are compared bit by bit. No pair within the distance threshold is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, xxhash64

from earmark.llm.batches import map_texts
from earmark.llm.cells import TILE, tile_cells
from earmark.llm.columns import document_key
from earmark.llm.components import label_components, local_connected_components
from earmark.llm.selection import replicate_documents
from earmark.llm.staging import stage
from earmark.operators.skew import estimate_task_count

_BITS = 64
# Number of axis groups per grid. Higher values give finer cells but more grids.
_GROUPS_PER_GRID = 3
_SHINGLES_PER_BATCH = 65_536
_ROWS_PER_BUNDLE = 100_000


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Return the SimHash of ``text`` as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased. Text shorter than a shingle is treated as one shingle, and text with no words
    hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    bit_votes = np.zeros(_BITS, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(seed)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
            -1, _BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def simhash_classes(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Transitively group ``docs`` (doc_id, text) whose fingerprints differ in at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (signed), ``component_id`` (the smallest id in
    its group), ``group`` (a representative fingerprint that identifies the group even if ids are null or
    duplicated) and the ``document`` key. ``segment_bits`` affects only performance.

    Null and blank texts have fingerprint 0 and are matched like any other; long texts are hashed in full.
    Duplicate rows are preserved. A row with a null id is grouped by its text but never supplies the
    ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    if (
        shingle_words < 1
        or segment_bits not in (2, 4, 8, 16)
        or not 0 <= max_distance < _BITS // segment_bits
    ):
        raise ValueError(
            "need shingle_words >= 1, segment_bits of 2, 4, 8 or 16, and more segments than max_distance"
        )
    fingerprint_col = map_texts(
        partial(fingerprint, shingle_words=shingle_words, seed=seed), pa.int64()
    )
    fingerprints = stage(
        docs.select("doc_id", document_key(), fingerprint_col.alias("fingerprint"))
    )
    edges = find_fingerprint_edges(
        stage(fingerprints.select("fingerprint").distinct()), max_distance, segment_bits
    )
    components = label_components(
        fingerprints.withColumn("node", col("fingerprint")), edges, "doc_id"
    )
    return components.selectExpr(
        "doc_id", "fingerprint", "component_id", "node AS `group`", "document"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest id in each ``simhash_classes`` group."""
    min_id_doc = expr("min_by(document, struct(doc_id IS NULL, document)) AS document")
    representatives = simhash_classes(docs, **options).groupBy("group").agg(min_id_doc)
    return replicate_documents(
        docs, document_key(), representatives.selectExpr("document", "1 AS copies")
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, segment_bits: int
) -> DataFrame:
    """Return edges (a, b) between the distinct ``fingerprints``.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    grid_masks = _grid_masks(max_distance, segment_bits)
    cell_members = (
        fingerprints.select(
            col("fingerprint").alias("node"),
            _segment_counts(segment_bits).alias("counts"),
        )
        .select(
            "*",
            explode(array(*(lit(mask).cast("long") for mask in grid_masks))).alias(
                "grid"
            ),
        )
        .selectExpr(
            "xxhash64(grid, counts & grid) AS cell", "0 AS clique", "node", "counts"
        )
    )
    tiles = tile_cells(cell_members).select(
        xxhash64(*TILE).alias("tile"), "node", "counts"
    )

    # Most tiles have only one or two rows, so process them in bundles.
    num_rows = fingerprints.count() * len(grid_masks)
    num_tasks = estimate_task_count(fingerprints, num_rows)
    num_bundles = max(num_rows // _ROWS_PER_BUNDLE, 8 * num_tasks)

    def find_edges(bundle: pa.Table) -> pa.Table:
        return _find_edges_within_tiles(bundle, max_distance)

    bundled = tiles.selectExpr("*", f"pmod(tile, {num_bundles}) AS bundle").repartition(
        num_tasks, "bundle"
    )
    return bundled.groupBy("bundle").applyInArrow(find_edges, "a long, b long")


def _segment_counts(segment_bits: int) -> Column:
    """Encode each segment's bit count in unary at that segment's bit offset.

    The Manhattan distance between two count vectors is then the bit count of their XOR.
    """
    unary_exprs = (
        f"shiftleft(shiftleft(1L, bit_count(shiftright(fingerprint, {offset}) & {2**segment_bits - 1})) - 1, {offset})"
        for offset in range(0, _BITS, segment_bits)
    )
    return expr(" | ".join(unary_exprs))


def _grid_masks(max_distance: int, segment_bits: int) -> list[int]:
    """Return one signed bitmask per grid, selecting that grid's axes from the count vector.

    Vectors in range differ on at most ``max_distance`` axes. Axes are assigned to groups round-robin, and each grid
    omits a different combination of ``max_distance`` groups, so two such vectors share a cell in at least one grid.
    """
    axes = [(2**segment_bits - 1) << offset for offset in range(0, _BITS, segment_bits)]
    num_groups = min(max_distance + _GROUPS_PER_GRID, len(axes))
    grids = combinations(
        [sum(axes[group::num_groups]) for group in range(num_groups)],
        num_groups - max_distance,
    )
    return (
        np.array([sum(group_masks) for group_masks in grids], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _find_edges_within_tiles(bundle: pa.Table, max_distance: int) -> pa.Table:
    """Return at most one edge per fingerprint, to the smallest one in its connected component within the bundle."""
    bundle = bundle.sort_by("tile")
    fingerprints, counts = (
        bundle[name].to_numpy().view(np.uint64) for name in ("node", "counts")
    )
    pairs = [np.empty((2, 0), np.uint64)]
    for indices in _pairs_within_tiles(bundle["tile"].to_numpy()):
        candidates = fingerprints[
            indices[
                :,
                np.bitwise_count(counts[indices[0]] ^ counts[indices[1]])
                <= max_distance,
            ]
        ]
        pairs.append(
            candidates[
                :, np.bitwise_count(candidates[0] ^ candidates[1]) <= max_distance
            ]
        )
    nodes, roots = local_connected_components(*np.hstack(pairs).view(np.int64))
    return pa.table({"a": nodes, "b": roots})


def _pairs_within_tiles(tiles: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the index pairs in sorted ``tiles`` that share a tile, in order of increasing index gap."""
    indices = np.arange(len(tiles))
    for gap in count(1):
        indices = indices[indices + gap < len(tiles)]
        indices = indices[tiles[indices] == tiles[indices + gap]]
        if not len(indices):
            return
        yield np.stack([indices, indices + gap])
