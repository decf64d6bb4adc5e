"""Connected components of a near-duplicate graph with 64-bit integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from earmark.limits import Limit
from earmark.llm.staging import stage
from earmark.operators.skew import salted_join

# Maximum edges to process in one task; larger graphs are first reduced to this size by distributed contraction.
EDGES_PER_TASK = Limit("taskLinks", 1_000_000)


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of the edges ``(a, b)``, and the smallest node in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = endpoints[: len(a)], endpoints[len(a) :], np.arange(len(nodes))
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
    return nodes, nodes[root]


def label_components(
    members_df: DataFrame, edges_df: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``, the smallest id in each row's component, and replace ``node`` with the component root.

    ``edges_df`` has the columns ``a`` and ``b``. Any number of members may share a node or a component.
    ``members_df`` is read more than once.
    """
    with_roots_df = stage(
        _replace_with_roots(members_df, "node", _find_roots(edges_df, 0))
    )
    component_ids_df = stage(
        with_roots_df.groupBy("node").agg(F.min(id_column).alias("component_id"))
    )
    return salted_join(with_roots_df, component_ids_df, ["node"])


def _find_roots(edges_df: DataFrame, level: int) -> DataFrame:
    """Return (node, root) rows with one root per component. Rows for the roots themselves may be missing.

    Uses random-mate contraction: nodes with a negative hash merge into a neighbour with a non-negative hash. On
    average this removes at least a quarter of the connected nodes of any graph, so the levels shrink geometrically.
    """
    edges_df = stage(
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges_df.count() <= EDGES_PER_TASK.of(edges_df):
        return stage(
            edges_df.coalesce(1).mapInArrow(_contract_partition, "node long, root long")
        )
    merges_df = stage(
        edges_df.toDF("node", "root")
        .union(edges_df.select("b", "a"))
        .filter(f"xxhash64(node, {level}) < 0 AND xxhash64(root, {level}) >= 0")
        .groupBy("node")
        .agg(F.min("root").alias("root"))
    )
    roots_df = _find_roots(
        _replace_with_roots(
            stage(_replace_with_roots(edges_df, "a", merges_df)), "b", merges_df
        ),
        level + 1,
    )
    return stage(_replace_with_roots(merges_df, "root", roots_df).unionByName(roots_df))


def _replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, leaving unmatched nodes unchanged."""
    joined_df = salted_join(
        df, roots_df.selectExpr(f"node AS {column}", "root AS target"), [column], "left"
    )
    return joined_df.withColumn(column, coalesce("target", column)).drop("target")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, roots = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})
