"""Column-level table operators: name normalisation and integer narrowing."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
# Narrowest first: (Spark type name, smallest value, largest value).
_INTEGER_RANGES = [
    ("tinyint", -(2 ** 7), 2 ** 7 - 1),
    ("smallint", -(2 ** 15), 2 ** 15 - 1),
    ("int", -(2 ** 31), 2 ** 31 - 1),
    ("bigint", -(2 ** 63), 2 ** 63 - 1),
]


def snake_case(name: str) -> str:
    """'CreditCard' -> 'credit_card', ' LastName ' -> 'last_name', 'userid' stays."""
    s = name.strip()
    s = re.sub(r"(?<=[A-Z])(?=[A-Z][a-z])", "_", s)
    s = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", s)
    s = re.sub(r"[\s\-]+", "_", s)
    return s.lower()


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the columns of a numeric type, without those in ``exclude``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Renames every column to snake_case; raises when two names collide afterwards."""
    names = [snake_case(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def integer_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _INTEGER_TYPES)]


def narrowest_integer_type(lo, hi) -> str | None:
    if lo is None or hi is None:
        return None
    for name, a, b in _INTEGER_RANGES:
        if a <= lo and hi <= b:
            return name
    return "bigint"


def downcast_integers(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Casts each integer column to the narrowest signed type that holds its minimum and
    maximum. One aggregate pass finds the ranges; only that one summary row reaches the
    Spark driver. Columns with no values keep their type."""
    cols = integer_columns(df) if cols is None else list(cols)
    if not cols:
        return df
    bounds = df.agg(*[F.struct(F.min(c), F.max(c)).alias(c) for c in cols]).first()
    casts = {}
    for c in cols:
        lo, hi = bounds[c][0], bounds[c][1]
        target = narrowest_integer_type(lo, hi)
        if target is not None:
            casts[c] = F.col(c).cast(target)
    return df.withColumns(casts) if casts else df
