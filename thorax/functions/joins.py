"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes a side may have to be broadcast explicitly; larger sides are left to
# adaptive execution, which measures them and splits skewed partitions.
BROADCAST_BYTES = 64 << 20


def row_bytes(schema: T.StructType) -> Column:
    """About how many bytes a row of ``schema`` takes."""
    return sum((_bytes(F.col(f"`{f.name}`"), f.dataType) for f in schema), F.lit(16))


def _bytes(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value) + 8
    elif isinstance(kind, T.StructType):
        size = sum((_bytes(value[f.name], f.dataType) for f in kind), F.lit(8))
    elif isinstance(kind, T.ArrayType):
        fixed = not isinstance(kind.elementType, (T.StringType, T.BinaryType, T.StructType, T.ArrayType, T.MapType))
        size = F.size(value) * 8 if fixed else F.aggregate(
            value, F.lit(8).cast("long"), lambda total, item: total + _bytes(item, kind.elementType))
    else:
        return F.lit(8)
    return F.coalesce(size.cast("long"), F.lit(8))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its rows add up to at most ``max_bytes``.

    Meant for small derived tables (pair lists, set lists) that meet a large
    table on a coarse key, where one hot key would otherwise land in one
    task. One aggregate job measures the rows.
    """
    size = df.agg(F.sum(row_bytes(df.schema))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
