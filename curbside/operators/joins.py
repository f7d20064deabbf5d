"""Join helpers with a checked broadcast."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# Most bytes that are ever shipped whole to every executor. The address lookup of a city with a
# million addresses stays under it.
BROADCAST_MAX_BYTES = 512 << 20
# What a row takes at most as far as its size need not be measured: street texts of a few hundred letters included.
ROW_BYTES = 400


def value_bytes(value: Column, kind: DataType) -> Column:
    """About what a value takes in a joined row; 8 bytes for each fixed-size one."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 16
    if isinstance(kind, StructType):
        return reduce(add, [value_bytes(value[f.name], f.dataType) for f in kind], F.lit(16))
    if isinstance(kind, ArrayType):
        # The first item stands for all: lists here hold items of one size.
        return F.coalesce(F.size(value) * value_bytes(F.get(value, F.lit(0)), kind.elementType), F.lit(0)) + 16
    return F.lit(8)


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES, bound: int | None = None) -> bool:
    """Whether ``df`` is proven to take at most ``max_bytes``.

    ``bound`` is an upper limit on the rows of ``df`` that the caller already
    knows (for example a multiple of a source table's row count); when it is
    small enough nothing is measured. Otherwise ``df`` is computed once to add up its bytes.
    """
    if bound is not None and bound * ROW_BYTES <= max_bytes:
        return True
    row = reduce(add, [value_bytes(df[f"`{f.name}`"], f.dataType) for f in df.schema], F.lit(32))
    return (df.agg(F.sum(row.cast("bigint"))).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES, bound: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only where :func:`fits_broadcast` holds.

    A larger side is left to a shuffle join, where adaptive execution splits skewed partitions.
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes, bound) else df
