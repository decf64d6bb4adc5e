"""Fit multiple k-means models on a full table, sharing each pass over the data.

Initial centres are sampled from all rows, as in Bahmani et al., "Scalable k-means++" (2012). Each pass computes
per-cluster partial sums in every partition and aggregates them in Spark, so the data collected to the driver
depends on k rather than table size. Unlike MLlib's estimator, this guarantees non-empty clusters, stops based on
the measured error reduction, and produces the same model regardless of partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from earmark.functions.features import vector_sum
from earmark.functions.sql import double, named_exprs
from earmark.operators import lloyd
from earmark.operators.geometry import Points, distance, to_matrix, to_vector_column
from earmark.operators.ordering import top_per_group

# A fit has converged when an iteration reduces the error by at most this fraction.
_TOLERANCE = 2e-3
# Number of passes that sample candidate centres, and candidates sampled per cluster in each pass.
_SAMPLING_ROUNDS = 2
_OVERSAMPLING = 8

_PARTIAL_SUMS_SCHEMA = "trial bigint, cluster bigint, size bigint, error double, sums array<double>, reach double, outlier array<double>"


@dataclass(frozen=True)
class SharedModel:
    """Cluster centres for the vector column ``column``, with cluster statistics from a full pass over the data."""

    column: str
    centres: np.ndarray
    sizes: np.ndarray
    errors: np.ndarray
    sums: np.ndarray
    # The single vector farthest from its assigned centre; empty if every vector equals its centre.
    outlier: np.ndarray

    @classmethod
    def empty(cls, column: str) -> "SharedModel":
        empty_matrix = np.empty((0, 0))
        return cls(
            column,
            empty_matrix,
            np.empty(0, np.int64),
            np.empty(0),
            empty_matrix,
            empty_matrix,
        )

    @property
    def k(self) -> int:
        return len(self.centres)

    @property
    def error(self) -> float:
        return float(self.errors.sum())

    def label(self) -> Column:
        """Return a column with the index of the nearest centre, breaking ties by lowest index."""
        centres = self.centres

        @arrow_udf("int")
        def find_nearest_centre(vectors: pa.Array) -> pa.Array:
            return pa.array(Points(to_matrix(vectors)).owners(centres), pa.int32())

        return find_nearest_centre(self.column)

    def centroid_of(self, cluster_expr: str) -> Column:
        centres_sql = ", ".join(
            f"array({', '.join(map(double, centre))})" for centre in self.centres
        )
        return expr(
            f"get(CAST(array({centres_sql}) AS array<array<double>>), {cluster_expr})"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one (cluster, centroid, tracks, squared_error) row per cluster."""
        clusters = {
            "cluster": np.arange(self.k, dtype=np.int32),
            "centroid": to_vector_column(self.centres),
        }
        return spark.createDataFrame(
            pa.table({**clusters, "tracks": self.sizes, "squared_error": self.errors})
        )

    def is_full(self, k: int) -> bool:
        """Return whether no cluster is empty and there are either ``k`` clusters or one per distinct vector."""
        return bool(self.sizes.all()) and (self.k == k or not len(self.outlier))

    def next_centres(self, k: int) -> np.ndarray:
        """Return the non-empty clusters' means, adding the outlier as a centre if there are fewer than ``k``."""
        non_empty = self.sizes > 0
        return np.vstack(
            [self.sums[non_empty] / self.sizes[non_empty, None], self.outlier]
        )[:k]

    def merged(self, k: int, seed: int) -> np.ndarray:
        """Reduce the cluster means to at most ``k`` centres using k-means weighted by cluster size."""
        non_empty = self.sizes > 0
        return lloyd.fit(
            self.sums[non_empty] / self.sizes[non_empty, None],
            self.sizes[non_empty],
            k,
            seed,
            0,
        )[0]


def fit_shared_models(
    df: DataFrame, specs: Sequence[tuple[str, int]], seed: int
) -> list[SharedModel]:
    """Fit one model per (vector column, k) pair in ``specs``. Return empty models if ``df`` is empty."""
    if not specs or min(k for _, k in specs) < 1:
        raise ValueError("k must be at least 1")
    sample_size = _OVERSAMPLING * max(k for _, k in specs)
    candidates = {column: [] for column, _ in specs}
    for round_index in range(_SAMPLING_ROUNDS):
        for column, vector in _sample_candidate_centres(
            df, candidates, sample_size, seed, round_index
        ):
            candidates[column].append(vector)
    if not all(candidates.values()):
        return [SharedModel.empty(column) for column, _ in specs]
    # Summarise each candidate by the count and mean of the rows assigned to it.
    candidate_models = dict(
        zip(
            candidates,
            _evaluate_trials(
                df,
                [(column, np.array(vectors)) for column, vectors in candidates.items()],
            ),
        )
    )
    return _fit_until_converged(
        df, specs, [candidate_models[column].merged(k, seed) for column, k in specs]
    )


def _sample_candidate_centres(
    df: DataFrame,
    candidates: dict[str, list],
    sample_size: int,
    seed: int,
    round_index: int,
) -> list[tuple[str, list]]:
    """Sample ``sample_size`` vectors per column, weighted by squared distance to the nearest existing candidate."""

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column, existing in candidates.items():
                vectors = to_matrix(batch[column])
                centres = np.array(existing)
                distances = (
                    distance(vectors, centres[Points(vectors).owners(centres)])
                    if existing
                    else np.ones(len(vectors))
                )
                sampling_keys = lloyd.exponential_sampling_keys(
                    vectors[distances > 0],
                    np.square(distances[distances > 0]),
                    seed,
                    round_index,
                )
                indices = np.argsort(sampling_keys)[:sample_size]
                arrays = [
                    pa.repeat(column, len(indices)),
                    sampling_keys[indices],
                    to_vector_column(vectors[distances > 0][indices]),
                ]
                yield pa.record_batch(arrays, ["space", "time", "vector"])

    batch_samples = df.select(*candidates).mapInArrow(
        sample_batches, "space string, time double, vector array<double>"
    )
    samples = top_per_group(batch_samples, ["space"], ["time", "vector"], sample_size)
    return sorted(map(tuple, samples.select("space", "vector").collect()))


def fit_k_range(df: DataFrame, column: str, max_k: int, seed: int) -> list[SharedModel]:
    """Fit models with non-increasing error for k from 1 to ``max_k``, capped at the number of distinct vectors."""
    fitted = fit_shared_models(df, [(column, k) for k in range(1, max_k + 1)], seed)
    models = [model for k, model in enumerate(fitted, 1) if model.k == k]
    for index in range(1, len(models)):
        if models[index].error > models[index - 1].error:
            # Poor initialisation. Refit from the previous model plus one centre, which can only lower its error.
            k = index + 1
            (models[index],) = _fit_until_converged(
                df, [(column, k)], [models[index - 1].next_centres(k)]
            )
    return models


def _fit_until_converged(
    df: DataFrame, specs: Sequence[tuple[str, int]], initial_centres: list[np.ndarray]
) -> list[SharedModel]:
    models = _evaluate_trials(
        df, [(column, centres) for (column, _), centres in zip(specs, initial_centres)]
    )
    active_indices = list(range(len(models)))
    has_iterated = False
    while active_indices:
        next_models = _evaluate_trials(
            df,
            [
                (models[i].column, models[i].next_centres(specs[i][1]))
                for i in active_indices
            ],
        )
        for index, next_model in zip(list(active_indices), next_models):
            has_improved = next_model.error < (1 - _TOLERANCE) * models[index].error
            if (
                has_iterated
                and models[index].is_full(specs[index][1])
                and not has_improved
            ):
                active_indices.remove(index)
            else:
                models[index] = next_model
        has_iterated = True
    return models


def _evaluate_trials(
    df: DataFrame, trials: list[tuple[str, np.ndarray]]
) -> list[SharedModel]:
    """Assign rows to each trial's centres and compute cluster statistics in a single pass over ``df``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points_by_column = {
                column: Points(to_matrix(batch[column]))
                for column in batch.column_names
            }
            for trial, (column, centres) in enumerate(trials):
                step = lloyd.lloyd_step(
                    points_by_column[column], np.ones(batch.num_rows), centres
                )
                k = len(centres)
                farthest = np.full(k, step.distance.argmax())
                yield pa.record_batch(
                    {
                        "trial": np.full(k, trial),
                        "cluster": np.arange(k),
                        "size": step.mass.astype(np.int64),
                        "error": np.bincount(step.owner, np.square(step.distance), k),
                        "sums": to_vector_column(step.sums),
                        "reach": step.distance[farthest],
                        "outlier": to_vector_column(
                            points_by_column[column].vectors[farthest]
                        ),
                    }
                )

    num_features = trials[0][1].shape[1]
    sum_exprs = named_exprs(
        size="sum(size)", error="sum(error)", sums=vector_sum("sums", num_features)
    )
    totals = (
        df.select(*sorted({column for column, _ in trials}))
        .mapInArrow(compute_partial_sums, _PARTIAL_SUMS_SCHEMA)
        .groupBy("trial", "cluster")
        .agg(*sum_exprs, *named_exprs(far="max(struct(reach, outlier))"))
        .collect()
    )
    models = []
    for trial, (column, centres) in enumerate(trials):
        clusters = sorted(
            (row for row in totals if row.trial == trial), key=lambda row: row.cluster
        )
        cluster_stats = (
            np.array([row[name] for row in clusters])
            for name in ("size", "error", "sums")
        )
        outlier = np.array(
            [clusters[0].far.outlier] if clusters[0].far.reach > 0 else []
        ).reshape(-1, num_features)
        models.append(SharedModel(column, centres, *cluster_stats, outlier))
    return models
