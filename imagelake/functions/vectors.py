"""Column expressions over embedding vectors (``array<float>`` columns).

All of them are built-in higher-order functions, so they stay in the JVM and
inside whole-stage code generation; arithmetic is done in double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DIM = 512

INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bad_element(x: Column) -> Column:
    """An element that may not enter an index: null, NaN or infinite."""
    return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(INF))


def has_bad_element(vec: str | Column) -> Column:
    return F.coalesce(F.exists(_col(vec), bad_element), F.lit(False))


def is_valid_vector(vec: str | Column, dim: int = DEFAULT_DIM) -> Column:
    """Non-null, exactly ``dim`` elements, none null, NaN or infinite."""
    v = _col(vec)
    return F.coalesce(v.isNotNull() & (F.size(v) == dim) & ~has_bad_element(v), F.lit(False))


def vector_status(vec: str | Column, dim: int = DEFAULT_DIM) -> Column:
    """First fault of a vector: null_vector, bad_dimension, bad_element, else ok."""
    v = _col(vec)
    return (F.when(v.isNull(), "null_vector")
            .when(F.size(v) != dim, "bad_dimension")
            .when(has_bad_element(v), "bad_element")
            .otherwise("ok"))


def sum_of_squares(vec: str | Column) -> Column:
    return F.aggregate(_col(vec), F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_norm(vec: str | Column) -> Column:
    return F.sqrt(sum_of_squares(vec))


def dot(a: str | Column, b: str | Column) -> Column:
    prods = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def l2_distance(a: str | Column, b: str | Column) -> Column:
    diffs = F.zip_with(_col(a), _col(b),
                       lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, x: acc + x))


def normalized(vec: str | Column, as_float: bool = True) -> Column:
    """Unit-length copy of a vector, null for a zero vector."""
    v = _col(vec)

    def scale(norm: Column) -> Column:
        scaled = F.transform(v, lambda x: x.cast("double") / norm)
        return F.when(norm > 0, scaled.cast("array<float>") if as_float else scaled)

    # As an element of an array the norm is computed once, not for every number.
    return F.element_at(F.transform(F.array(l2_norm(v)), scale), 1)


def is_zero_vector(vec: str | Column) -> Column:
    return F.coalesce(F.forall(_col(vec), lambda x: x == 0), F.lit(False))
