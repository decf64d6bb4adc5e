"""Fit one k-means model per listener, for all listeners in one job.

Training rows are (user_id, id, vector, weight) and are counted per listener first. A typical library is
shuffled once and fitted to convergence in a single task. Oversized libraries stay distributed and iterate
together as Spark jobs, assigning points by tile and averaging with ``groupBy``. Both paths use the same
initialization, empty-cluster handling and tolerance, so they produce the same model.
"""

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from earmark import limits
from earmark.functions.features import vector_sum
from earmark.functions.sql import named_exprs
from earmark.operators import lloyd
from earmark.operators.geometry import Points, to_matrix, to_vector_column
from earmark.operators.nearest import assign_nearest_centroid
from earmark.operators.ordering import Ordering
from earmark.operators.skew import (
    GroupSizes,
    TileFunction,
    apply_to_cogroups,
    prepare_skew_join_lookup,
    estimate_task_count,
)
from earmark.sources.scratch import checkpoint, stage

# A fit has converged when one more iteration reduces the error by at most this fraction.
TOLERANCE = 1e-3

_CLUSTER_KEY = ["user_id", "cluster"]


def is_valid_centroid(dim: int) -> str:
    """Return a SQL predicate that checks ``centroid`` has exactly ``dim`` values, all finite. Never null."""
    return f"coalesce(size(centroid) = {dim} AND forall(centroid, x -> abs(x) < double('inf')), false)"


def fit_per_listener(
    training: DataFrame, target_counts: DataFrame, dim: int, seed: int
) -> DataFrame:
    """Fit a k-means model for each listener.

    Returns (user_id, cluster, k, centroid, weight, total_weight) for non-empty clusters numbered from 0.
    k is the listener's ``k_wanted`` in ``target_counts``, capped at their number of distinct vectors.
    """

    def fit_library(rows: pa.Table, target: pa.Table) -> pa.Table | None:
        if not target.num_rows:
            return None
        vectors = to_matrix(rows["vector"])
        weights = rows["weight"].to_numpy()
        centres, weight_sums = lloyd.fit(
            vectors, weights, target["k_wanted"][0].as_py(), seed, TOLERANCE
        )
        k = len(centres)
        model = {
            "cluster": range(k),
            "k": [k] * k,
            "centroid": to_vector_column(centres),
            "weight": weight_sums,
        }
        return pa.table(
            {
                "user_id": pa.repeat(rows["user_id"][0], k),
                **model,
                "total_weight": [weight_sums.sum()] * k,
            }
        )

    return _dispatch_by_size(
        training,
        target_counts.select("user_id", "k_wanted").filter("k_wanted > 0"),
        "user_id string, cluster int, k int, centroid array<double>, weight bigint, total_weight bigint",
        fit_library,
        lambda rows, targets: _fit_distributed(rows, targets, dim, seed),
    )


def refine_per_listener(
    training: DataFrame, initial_centroids: DataFrame, dim: int, iterations: int
) -> DataFrame:
    """Refine each listener's ``initial_centroids`` with up to ``iterations`` Lloyd iterations.

    Returns (user_id, cluster, centroid, tracks, weight). Cluster numbers are preserved, and a cluster
    with no assigned tracks is dropped permanently.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")

    def refine_library(rows: pa.Table, model: pa.Table) -> pa.Table | None:
        if not model.num_rows:
            return None
        rows, model = rows.sort_by("id"), model.sort_by("cluster")
        points = Points(to_matrix(rows["vector"]))
        weights = rows["weight"].to_numpy()
        indices, centres, sizes, weight_sums = lloyd.refine(
            points, weights, to_matrix(model["centroid"]), iterations
        )
        keys = {name: model[name].take(indices) for name in _CLUSTER_KEY}
        return pa.table(
            {
                **keys,
                "centroid": to_vector_column(centres),
                "tracks": sizes,
                "weight": weight_sums,
            }
        )

    return _dispatch_by_size(
        training,
        initial_centroids.select(*_CLUSTER_KEY, "centroid"),
        "user_id string, cluster int, centroid array<double>, tracks bigint, weight bigint",
        refine_library,
        lambda rows, model: _refine_distributed(rows, model, dim, iterations),
    )


def init_centroids_by_hash(training: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each listener's first ``k`` tracks, ordered by the MD5 of their id, as initial centroids.

    The result does not depend on a seed or on partitioning.
    """
    numbered = Ordering.within(training, ["user_id"]).number(
        training, ["md5(id)", "id"], "cluster"
    )
    first_k = numbered.join(
        prepare_skew_join_lookup(counts.select("user_id", "k")), "user_id"
    ).filter("cluster < k")
    return checkpoint(
        first_k.selectExpr("user_id", "int(cluster) AS cluster", "vector AS centroid")
    )


def _dispatch_by_size(
    training: DataFrame,
    params: DataFrame,
    schema: str,
    local_fn: TileFunction,
    distributed_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Route each listener's rows from both DataFrames to ``local_fn``, or to ``distributed_fn`` if oversized."""
    training = training.select("user_id", "id", "vector", "weight")
    user_ids = training.select("user_id").union(params.select("user_id"))
    sizes = GroupSizes.measure(user_ids, ["user_id"], limits.FIT_ROWS.of(training))
    num_tasks = estimate_task_count(training, sizes.rows)
    if sizes.oversized is None:
        return apply_to_cogroups(
            training, params, ["user_id"], num_tasks, local_fn, schema
        )
    small = (
        df.join(sizes.oversized, "user_id", "left_anti") for df in (training, params)
    )
    large = (
        checkpoint(df.join(sizes.oversized, "user_id", "left_semi"))
        for df in (training, params)
    )
    return apply_to_cogroups(
        *small, ["user_id"], num_tasks, local_fn, schema
    ).unionByName(distributed_fn(*large))


def _run_lloyd_iteration(
    points: DataFrame, centroids: DataFrame, dim: int
) -> DataFrame:
    """Return one row per non-empty cluster with its new ``mean``, size, ``error`` and ``farthest`` point."""
    clusters = (
        assign_nearest_centroid(points, centroids)
        .groupBy(*_CLUSTER_KEY)
        .agg(
            *named_exprs(
                sums=vector_sum("vector", dim, "weight"),
                tracks="count(*)",
                weight="sum(weight)",
                error="sum(weight * distance * distance)",
                farthest="max(struct(distance, vector))",
                members="bit_xor(xxhash64(user_id, cluster, id))",
            )
        )
    )
    return clusters.selectExpr(
        "* EXCEPT (sums)", "transform(sums, x -> x / weight) AS mean"
    )


def _refine_distributed(
    points: DataFrame, centroids: DataFrame, dim: int, iterations: int
) -> DataFrame:
    assignment_hash = None
    for _ in range(iterations):
        clusters = stage(_run_lloyd_iteration(points, centroids, dim))
        centroids = clusters.selectExpr(
            *_CLUSTER_KEY, "mean AS centroid", "tracks", "weight"
        )
        previous_hash = assignment_hash
        assignment_hash = clusters.selectExpr("bit_xor(members)").first()
        if assignment_hash == previous_hash:
            break
    return centroids


def _fit_distributed(
    training: DataFrame, target_counts: DataFrame, dim: int, seed: int
) -> DataFrame:
    points = checkpoint(
        training.groupBy("user_id", "vector").agg(
            *named_exprs(id="min(id)", weight="sum(weight)")
        )
    )
    per_listener = Ordering.within(points, ["user_id"])
    initial_centroids = _init_centroids(points, target_counts, seed, per_listener)
    means = stage(
        _run_lloyd_iteration(points, initial_centroids, dim).selectExpr(
            *_CLUSTER_KEY, "mean AS centroid"
        )
    )
    return converge_distributed(points, means, dim, per_listener)


def _init_centroids(
    points: DataFrame, target_counts: DataFrame, seed: int, per_listener: Ordering
) -> DataFrame:
    """Sample each listener's initial centroids and number them in sampling order."""

    def sample(candidates: DataFrame, round_idx: int) -> DataFrame:
        @arrow_udf("double")
        def sampling_key(vectors: pa.Array, rates: pa.Array) -> pa.Array:
            return pa.array(
                lloyd.exponential_sampling_keys(
                    to_matrix(vectors), rates.to_numpy(), seed, round_idx
                )
            )

        keyed = checkpoint(
            candidates.withColumn(
                "time", sampling_key("vector", expr("weight * distance * distance"))
            )
        )
        start, end = (
            f"ceil(k_wanted * {rounds} / {lloyd.INIT_ROUNDS})"
            for rounds in (round_idx, round_idx + 1)
        )
        ranked = per_listener.number(keyed, ["time", "vector"], "place").join(
            target_counts, "user_id"
        )
        sampled = ranked.filter(f"{start} + place < {end}")
        return stage(
            sampled.selectExpr(
                "user_id", f"int({start} + place) AS cluster", "vector AS centroid"
            )
        )

    centroids = sample(points.selectExpr("*", "1D AS distance"), 0)
    for round_idx in range(1, lloyd.INIT_ROUNDS):
        centroids = centroids.union(
            sample(
                assign_nearest_centroid(points, centroids).filter("distance > 0"),
                round_idx,
            )
        )
    return centroids


def converge_distributed(
    points: DataFrame, centroids: DataFrame, dim: int, per_listener: Ordering
) -> DataFrame:
    """Run Lloyd iterations on distinct ``points`` until every listener's model has converged.

    Listeners are excluded from further iterations as soon as their model converges.
    """
    converged_models = []
    previous = None
    may_have_empty = True
    while True:
        current = stage(
            centroids.join(
                _run_lloyd_iteration(points, centroids, dim), _CLUSTER_KEY, "left"
            )
        )
        if previous is not None:
            status = _check_convergence(previous, current)
            summary = status.selectExpr(
                "count_if(settled)", "count_if(NOT settled)", "any(has_emptied)"
            )
            num_converged, num_active, may_have_empty = summary.first()
            if num_converged or not num_active:
                converged = prepare_skew_join_lookup(status.filter("settled"))
                converged_models.append(previous.join(converged, "user_id"))
                if not num_active:
                    break
                points, current = (
                    stage(df.join(converged, "user_id", "left_anti"))
                    for df in (points, current)
                )
        previous = current
        centroids = current.filter("mean IS NOT NULL").selectExpr(
            *_CLUSTER_KEY, "mean AS centroid"
        )
        if may_have_empty and not current.filter("mean IS NULL").isEmpty():
            centroids = stage(
                centroids.union(_reseed_empty_clusters(current, per_listener))
            )
    models = per_listener.number(
        reduce(DataFrame.union, converged_models), ["cluster"], "number"
    )
    return models.selectExpr(
        "user_id", "int(number) AS cluster", "k", "centroid", "weight", "total_weight"
    )


def _check_convergence(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Flag in ``settled`` whether each listener's previous model has converged.

    A model has converged if it has no empty clusters and the next iteration reduced its error
    by a fraction of at most ``TOLERANCE``.
    """
    before = previous.groupBy("user_id").agg(
        *named_exprs(
            before="sum(error)",
            filled="count(weight)",
            k="int(count(*))",
            total_weight="sum(weight)",
        )
    )
    after = current.groupBy("user_id").agg(
        *named_exprs(after="sum(error)", has_emptied="any(weight IS NULL)")
    )
    converged_expr = f"filled = k AND NOT after < {1 - TOLERANCE}D * before"
    joined = before.join(after, "user_id")
    return joined.selectExpr(
        "user_id", "k", "total_weight", "has_emptied", f"{converged_expr} AS settled"
    )


def _reseed_empty_clusters(clusters: DataFrame, per_listener: Ordering) -> DataFrame:
    """Reseed each empty cluster at the farthest point of a donor cluster, using the highest-error donors first."""
    empty = clusters.filter("mean IS NULL").select(*_CLUSTER_KEY, "centroid")
    splittable = clusters.filter("tracks > 1 AND farthest.distance > 0")
    donors = per_listener.number(splittable, ["-error", "cluster"], "turn").select(
        "user_id", "turn", "farthest"
    )
    # With too few donors, the remaining empty clusters keep their centroids until the next iteration.
    # With no donors, every point already coincides with its centroid, so the empty clusters are dropped.
    return (
        per_listener.number(
            empty.join(splittable, "user_id", "left_semi"), ["cluster"], "turn"
        )
        .join(donors, ["user_id", "turn"], "left")
        .selectExpr(*_CLUSTER_KEY, "coalesce(farthest.vector, centroid) AS centroid")
    )
