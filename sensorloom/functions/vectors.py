"""Vector arithmetic between an array column and fitted constants, unrolled so that Spark can use code generation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorloom.functions.columns import quoted
from sensorloom.functions.numeric import sql_double


def _balanced_sum(terms: Sequence[str]) -> str:
    """Sum SQL terms as a balanced tree, which keeps the expression shallow for high-dimensional vectors."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"


def weighted_sum(
    vector_col: str, weights: Sequence[float], intercept: float = 0.0
) -> Column:
    """Return the dot product of the vector and ``weights``, plus ``intercept``."""
    terms = [
        f"{quoted(vector_col)}[{i}] * {sql_double(weight)}"
        for i, weight in enumerate(weights)
    ]
    return F.expr(_balanced_sum([*terms, sql_double(intercept)]))


def squared_distance(
    vector_col: str, centre: Sequence[float], weights: Sequence[float] | None = None
) -> Column:
    """Return the squared Euclidean distance to ``centre``, optionally weighted per dimension."""
    terms = [
        f"pow({quoted(vector_col)}[{i}] - {sql_double(value)}, 2)"
        for i, value in enumerate(centre)
    ]
    if weights is not None:
        terms = [
            f"{term} * {sql_double(weight)}" for term, weight in zip(terms, weights)
        ]
    return F.expr(_balanced_sum(terms))


def grid_cell(vector_col: str, n_dims: int, cell_size: float) -> Column:
    """Return the coordinates of the vector's cell in an ``n_dims``-dimensional grid with spacing ``cell_size``."""
    return F.array(
        *[
            F.expr(f"floor({quoted(vector_col)}[{axis}] / {sql_double(cell_size)})")
            for axis in range(n_dims)
        ]
    )


def argmax(values: str | Column) -> Column:
    """Return the zero-based index of the maximum value, choosing the first on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
