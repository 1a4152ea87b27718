"""Euclidean distance as built-in column expressions.

Distances sum squared coordinate differences left to right, starting from the
first coordinate, so results are bit-identical wherever the same fold is used.
When the dimension is known the sum is unrolled into plain arithmetic, which
stays inside whole-stage code generation; otherwise an array fold is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sq_distance(a, b, dim: int | None = None) -> Column:
    """Squared Euclidean distance between two ``array<double>`` columns.

    With ``dim`` the sum is unrolled; ``b`` may also be a Python sequence of floats
    (a fixed target), in which case its values are inlined as literals.
    """
    a = _col(a)
    if not isinstance(b, (list, tuple)):
        b = _col(b)
    if dim is None:
        if isinstance(b, (list, tuple)):
            dim = len(b)
        else:
            return F.aggregate(
                F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
                F.lit(0.0).cast("double"),
                lambda acc, t: acc + t,
            )
    total = None
    for i in range(dim):
        bi = F.lit(float(b[i])) if isinstance(b, (list, tuple)) else b.getItem(i)
        diff = a.getItem(i) - bi
        term = diff * diff
        total = term if total is None else total + term
    return total


def distance(a, b, dim: int | None = None) -> Column:
    """Euclidean distance: the square root of :func:`sq_distance`."""
    return F.sqrt(sq_distance(a, b, dim))


def vector_dimension(points: DataFrame, vec: str = "vec") -> int:
    """Dimension of the vectors of a point table, checking that all agree.

    One small aggregate job; raises ``ValueError`` on ragged or empty vectors.
    """
    row = points.agg(F.min(F.size(vec)).alias("lo"), F.max(F.size(vec)).alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("empty point table")
    if row["lo"] != row["hi"] or row["lo"] < 1:
        raise ValueError(f"vectors have different lengths ({row['lo']} to {row['hi']})")
    return int(row["lo"])


def checked_vectors(points: DataFrame, dim: int, vec: str = "vec") -> DataFrame:
    """Fail the job on a vector of the wrong length, a null or a non-finite value.

    The check runs inside a filter, so it fires under any action, even ``count()``.
    """
    bad = (
        F.col(vec).isNull()
        | (F.size(vec) != F.lit(dim))
        | F.exists(vec, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    )
    return points.where(
        F.when(bad, F.raise_error(F.lit("bad point vector: wrong length, null or not finite")))
        .otherwise(F.lit(True))
    )
