"""Hash-based pseudorandom values. They depend only on row content, so they are stable across retries and file layouts."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from sensorloom.functions.columns import quoted

_HASH_RANGE = 1 << 53


def uniform(*names: str, seed: int) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) derived from the named columns and the seed."""
    return F.expr(
        f"pmod(xxhash64({int(seed)}, {', '.join(map(quoted, names))}), {_HASH_RANGE}) / {_HASH_RANGE}D"
    )


def row_hash(df: DataFrame, exclude: Collection[str | None] = ()) -> Column:
    """Return a 64-bit hash of a row's atomic, non-variant columns."""
    atomic_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return F.xxhash64(
        F.lit(0), *[quoted(name) for name in atomic_columns if name not in exclude]
    )
