"""Column selection by position, by name pattern, and struct flattening."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_by_position(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Keep the columns at 0-based ``positions``, in the listed order, with
    names, types and nesting unchanged. A position outside the schema fails."""
    names = df.columns
    for p in positions:
        if not 0 <= p < len(names):
            raise IndexError(f"column position {p} outside a schema of {len(names)} columns")
    return df.select(*[F.col(f"`{names[p]}`") for p in positions])


def columns_matching(columns: Sequence[str], patterns: Sequence[str]) -> list[str]:
    """Names that fully match at least one pattern (case-sensitive), in schema
    order, once each. A lone ``*`` matches every column."""
    compiled = [re.compile(".*" if p == "*" else p) for p in patterns]
    return [c for c in columns if any(rx.fullmatch(c) for rx in compiled)]


def project_by_pattern(df: DataFrame, patterns: Sequence[str] | str) -> DataFrame:
    """Keep columns whose whole name matches any pattern. A single string is
    split on commas; pass a list when a pattern itself holds a comma."""
    if isinstance(patterns, str):
        patterns = [p.strip() for p in patterns.split(",") if p.strip()]
    return df.select(*[F.col(f"`{c}`") for c in columns_matching(df.columns, patterns)])


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace struct ``column`` by its leaf fields (recursively), in place.
    A null struct gives null leaves."""
    out = []
    for field in df.schema.fields:
        if field.name == column:
            out.extend(_leaves(F.col(f"`{column}`"), field.dataType))
        else:
            out.append(F.col(f"`{field.name}`"))
    return df.select(*out)


def _leaves(col, dtype):
    if not isinstance(dtype, T.StructType):
        return [col]
    result = []
    for child in dtype.fields:
        sub = col.getField(child.name)
        if isinstance(child.dataType, T.StructType):
            result.extend(_leaves(sub, child.dataType))
        else:
            result.append(sub.alias(child.name))
    return result
