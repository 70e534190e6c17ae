"""Digests that stand for the content of nested rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_digest(columns: T.StructType) -> F.Column:
    """A digest of these columns that is equal exactly when all their values are, NULLs included."""
    plain = [_plain(F.col(f.name), f.dataType).alias(f.name) for f in columns.fields]
    return F.unhex(F.sha2(F.to_json(F.struct(*plain), {"ignoreNullFields": "false"}), 256))


def _plain(value: F.Column, kind: T.DataType) -> F.Column:
    """A value whose JSON text is equal exactly when the values are.

    JSON cuts timestamps to milliseconds and tells 0.0 from -0.0.
    """
    if isinstance(kind, T.StructType):
        fields = [_plain(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda element: _plain(element, kind.elementType))
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return value + F.lit(0.0)
    return F.unix_micros(value) if isinstance(kind, T.TimestampType) else value
