"""JSON rows: typed decoding of JSON-lines text and encoding with explicit nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.json_values import INT32_MAX, INT32_MIN


def to_json_keep_nulls(col: Column) -> Column:
    """JSON text of a struct with null fields written as ``null``, never omitted."""
    return F.to_json(col, {"ignoreNullFields": "false"})


def kind(v: Column, path: str) -> Column:
    """JSON type of a field (null when missing, VOID for JSON null)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def absent_or_null(k: Column) -> Column:
    return k.isNull() | (k == "VOID")


def text_ok(v: Column, path: str) -> Column:
    k = kind(v, path)
    return absent_or_null(k) | (k == "STRING")


def int_ok(v: Column, path: str) -> Column:
    k = kind(v, path)
    value = F.try_variant_get(v, path, "bigint")
    return absent_or_null(k) | ((k == "BIGINT") & value.between(INT32_MIN, INT32_MAX))


def text_field(v: Column, path: str) -> Column:
    return F.when(kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def int_field(v: Column, path: str) -> Column:
    return F.when(kind(v, path) == "BIGINT", F.try_variant_get(v, path, "int"))


def object_ok(v: Column, path: str) -> Column:
    k = kind(v, path)
    return absent_or_null(k) | k.startswith("OBJECT")


def is_object(v: Column, path: str) -> Column:
    return kind(v, path).startswith("OBJECT")
