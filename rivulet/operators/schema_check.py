"""Checked inserts: compare a result's types with the target's by position
before writing anything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def first_mismatch(result: T.DataType, target: T.DataType, path: str = "") -> str | None:
    """Dotted path (target names) of the first field whose type differs, in
    schema order; names and nullability are ignored. None when all agree."""
    if isinstance(target, T.StructType) or isinstance(result, T.StructType):
        if not (isinstance(target, T.StructType) and isinstance(result, T.StructType)):
            return path or "<root>"
        for i, field in enumerate(target.fields):
            child_path = f"{path}.{field.name}" if path else field.name
            if i >= len(result.fields):
                return child_path
            found = first_mismatch(result.fields[i].dataType, field.dataType, child_path)
            if found:
                return found
        if len(result.fields) > len(target.fields):
            return f"{path}.<extra>" if path else "<extra>"
        return None
    if isinstance(target, T.ArrayType):
        if not isinstance(result, T.ArrayType):
            return path
        return first_mismatch(result.elementType, target.elementType, f"{path}[]")
    if isinstance(target, T.MapType):
        if not isinstance(result, T.MapType):
            return path
        return first_mismatch(result.keyType, target.keyType, f"{path}.key") or first_mismatch(
            result.valueType, target.valueType, f"{path}.value"
        )
    return None if type(result) is type(target) and result == target else path


def check_insert(result: DataFrame, target_schema: T.StructType, target_path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``result`` to ``target_path`` only when its types match
    ``target_schema`` by position (renamed to the target's names). Returns a
    one-row report: accepted, field (first mismatching path, null when
    accepted). A refused insert writes nothing."""
    spark = result.sparkSession
    field = first_mismatch(result.schema, target_schema)
    accepted = field is None
    if accepted:
        result.toDF(*target_schema.fieldNames()).write.mode("append").format(fmt).save(target_path)
    return spark.createDataFrame([(accepted, field)], "accepted boolean, field string")


def converted(value: Column, given: T.DataType, target: T.DataType) -> tuple[Column, Column]:
    """``value`` converted to the target's type, struct fields by position, and
    whether the target can hold it: a value that would become null does not fit."""
    if isinstance(target, T.StructType):
        if not isinstance(given, T.StructType) or len(given.fields) != len(target.fields):
            raise ValueError(f"{given.simpleString()} has other fields than {target.simpleString()}")
        pairs = [converted(value[g.name], g.dataType, t.dataType) for g, t in zip(given.fields, target.fields)]
        built = F.struct(*(column.alias(t.name) for (column, _), t in zip(pairs, target.fields)))
        fits = F.lit(True)
        for _, ok in pairs:
            fits = fits & ok
        return F.when(value.isNotNull(), built), value.isNull() | fits
    column = value.try_cast(target)
    return column, value.isNull() | column.isNotNull()
