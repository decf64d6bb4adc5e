"""SQL expression builders for validating, vectorizing and unpivoting feature columns."""

from collections.abc import Iterable, Sequence


def is_finite(value: str) -> str:
    """Return SQL that is true for a finite number, false for NaN and infinity, and null for null."""
    return f"abs(double({value})) < double('inf')"


def all_finite(values: Iterable[str]) -> str:
    """Return SQL that checks that no value is null, NaN or infinite. It never evaluates to null."""
    return f"coalesce({' AND '.join(map(is_finite, values))}, false)"


def finite_or_null(value: str) -> str:
    return f"IF({is_finite(value)}, double({value}), NULL)"


def vector(values: Iterable[str]) -> str:
    return f"array({', '.join(f'double({value})' for value in values)})"


def finite_vector_or_null(values: Sequence[str]) -> str:
    """Return SQL for the vector of ``values``. The whole vector is null if any value is not finite."""
    return f"IF({all_finite(values)}, {vector(values)}, NULL)"


def vector_sum(column: str, dim: int, weight: str = "1") -> str:
    """Return a SQL aggregate for the element-wise weighted sum, using scalar sums to allow map-side aggregation."""
    return vector(f"sum({weight} * {column}[{index}])" for index in range(dim))


def euclidean(a: str, b: str, dim: int) -> str:
    """Return SQL for the Euclidean distance between two vectors, unrolled so that it supports codegen."""
    return f"sqrt({' + '.join(f'pow({a}[{index}] - {b}[{index}], 2)' for index in range(dim))})"


def unpivot_features(features: Iterable[str], **fields: str) -> str:
    """Return a SQL generator of one row per feature, with its name and ``fields``. ``{f}`` expands to the name."""
    template = ", ".join(f"'{field}', {value}" for field, value in fields.items())
    structs = (
        f"named_struct('feature', '{name}', {template.format(f=name)})"
        for name in features
    )
    return f"inline(array({', '.join(structs)}))"
