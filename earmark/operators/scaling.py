"""Feature scaling.

All statistics are computed in a single aggregation. There are only a few per feature, so they are
inlined into the query plan as literals and scaling is a simple projection.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from math import isfinite
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.features import finite_or_null, is_finite, vector
from earmark.functions.sql import double, named_exprs
from earmark.operators.skew import prepare_skew_join_lookup
from earmark.sources.scratch import checkpoint

Method = Literal["raw", "zscore", "unit_std", "minmax"]


@dataclass(frozen=True)
class FeatureStats:
    """Summary statistics of a feature's finite values. Undefined statistics are None."""

    mean: float | None
    std: float | None
    min_value: float | None
    max_value: float | None

    @property
    def is_constant(self) -> bool:
        # Compare min and max, since rounding error can give a constant column a nonzero standard deviation.
        return self.min_value == self.max_value

    @property
    def has_deviation(self) -> bool:
        return not self.is_constant and bool(self.std) and isfinite(self.std)


@dataclass(frozen=True)
class Scaler:
    spreads: dict[str, FeatureStats]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit a scaler on the finite values of each feature column."""
        finite_df = df.selectExpr(
            *(f"{finite_or_null(name)} AS {name}" for name in features)
        )
        stats_df = finite_df.selectExpr(
            *(
                f"array(avg({f}), stddev_samp({f}), min({f}), max({f}))"
                for f in features
            )
        )
        return cls(
            {
                name: FeatureStats(*stats)
                for name, stats in zip(features, stats_df.first())
            }
        )

    @classmethod
    def from_statistics(cls, stats_df: DataFrame) -> "Scaler":
        """Build a scaler from a DataFrame with one row of statistics per feature."""
        rows = stats_df.select(
            "feature", "mean", "std", "min_value", "max_value"
        ).collect()
        return cls({name: FeatureStats(*stats) for name, *stats in rows})

    @classmethod
    def from_model(cls, model_df: DataFrame) -> "Scaler":
        """Load a scaler from a saved model whose ``scaling`` column holds the ``description`` struct."""
        return cls.from_statistics(
            model_df.select("scaling").limit(1).selectExpr("inline(scaling.features)")
        )

    def description(self, features: Sequence[str], method: Method) -> str:
        """Return SQL for a struct holding the scaling method and the feature statistics in vector order."""

        def build_stats_struct(name: str) -> str:
            stats = asdict(self.spreads[name]).items()
            fields = (
                f"{'double(NULL)' if value is None else double(value)} AS {field}"
                for field, value in stats
            )
            return f"struct('{name}' AS feature, {', '.join(fields)})"

        return f"struct('{method}' AS method, array({', '.join(map(build_stats_struct, features))}) AS features)"

    def scaled(self, feature: str, method: Method) -> str:
        """Return SQL that scales a finite value. Zero-variance features scale to 0, or 0.5 for min-max."""
        stats = self.spreads[feature]
        if method == "raw":
            return f"double({feature})"
        if method == "minmax":
            if stats.is_constant:
                return "0.5D"
            return f"(({feature} - {double(stats.min_value)}) / {double(stats.max_value - stats.min_value)})"
        if method not in ("zscore", "unit_std"):
            raise ValueError(f"unknown scaling method {method!r}")
        if not stats.has_deviation:
            return "0D"
        numerator = (
            f"({feature} - {double(stats.mean)})" if method == "zscore" else feature
        )
        return f"({numerator} / {double(stats.std)})"

    def from_zscore(self, feature: str, zscore: str) -> str:
        """Return SQL that converts ``zscore`` to the feature's original units; null if no values were fitted."""
        stats = self.spreads[feature]
        if stats.mean is None:
            return "double(NULL)"
        return f"({double(stats.mean)} + {zscore} * {double(stats.std if stats.has_deviation else 0)})"

    def vector(self, features: Sequence[str], method: Method = "zscore") -> str:
        """Return SQL for the scaled feature vector of a row with no missing features."""
        return vector(self.scaled(name, method) for name in features)

    def transform(self, df: DataFrame, method: Method) -> DataFrame:
        """Scale every fitted column, replacing non-finite values with null."""

        def build_column_expr(name: str) -> str:
            if name not in self.spreads:
                return name
            return f"IF({is_finite(name)}, {self.scaled(name, method)}, NULL) AS {name}"

        return df.selectExpr(*map(build_column_expr, df.columns))


@dataclass(frozen=True)
class ModelSpace:
    """Preprocessing that maps a track to a feature vector. Saved with the model so scoring needs no refit."""

    scaler: Scaler
    method: Method
    absolute_loudness: bool

    @classmethod
    def fit(
        cls,
        tracks: DataFrame,
        features: Sequence[str],
        method: Method,
        absolute_loudness: bool,
    ) -> "ModelSpace":
        return cls(
            Scaler.fit(_with_absolute_loudness(tracks, absolute_loudness), features),
            method,
            absolute_loudness,
        )

    @classmethod
    def stored_with(cls, model_df: DataFrame) -> "ModelSpace | None":
        """Load the feature space that ``describe`` added to a model, or return None if the model is empty."""
        row = model_df.select("scaling.method", "absolute_loudness").first()
        return row and cls(Scaler.from_model(model_df), *row)

    def describe(self, model_df: DataFrame) -> DataFrame:
        scaling = self.scaler.description(list(self.scaler.spreads), self.method)
        return model_df.selectExpr(
            "*",
            f"{scaling} AS scaling",
            f"{bool(self.absolute_loudness)} AS absolute_loudness",
        )

    def vectors(self, tracks: DataFrame) -> DataFrame:
        """Return (id, vector) for each track. The tracks must have no missing features."""
        vector_expr = self.scaler.vector(list(self.scaler.spreads), self.method)
        return _with_absolute_loudness(tracks, self.absolute_loudness).selectExpr(
            "id", f"{vector_expr} AS vector"
        )


def _with_absolute_loudness(tracks: DataFrame, enabled: bool) -> DataFrame:
    return tracks.withColumn("loudness", F.abs("loudness")) if enabled else tracks


def scale_unit_std_per_group(
    df: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Divide the features of complete rows by their per-group standard deviation, for any number of groups."""
    df = checkpoint(df)
    stddev_expr = vector(
        f"IF(min({name}) = max({name}), NULL, stddev_samp({name}))" for name in features
    )
    stats_df = prepare_skew_join_lookup(
        df.groupBy(group_col).agg(*named_exprs(deviations=stddev_expr))
    )
    scaled_exprs = {
        name: f"coalesce(try_divide({name}, deviations[{index}]), 0D) AS {name}"
        for index, name in enumerate(features)
    }
    return df.join(stats_df, group_col).selectExpr(
        *(scaled_exprs.get(name, name) for name in df.columns)
    )
