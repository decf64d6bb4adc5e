"""Helpers for expressions written as SQL strings.

Wide expressions repeat for every feature, and Spark parses one string much faster than it handles the hundreds of
API calls that would build the same ``Column``. User input is never interpolated; it is passed as literals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, aliased by their keyword names."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def double(value: float) -> str:
    """Return a SQL double literal that preserves the full precision of ``value``."""
    return f"double('{float(value)!r}')"
