"""Parsing of space-separated text lines into typed rows, with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import space_fields, strict_int


def lines_of(socket_lines: DataFrame, channel: str) -> DataFrame:
    return socket_lines.filter(F.col("channel") == F.lit(channel))


def parse_ops(lines: DataFrame) -> DataFrame:
    """``id op_type tid``: split at single spaces (trailing empty fields
    dropped), id a 32-bit integer, further fields ignored. Keeps the raw
    ``line`` and adds ``reason`` (null when usable)."""
    fields = space_fields(F.col("line"))
    base = lines.select("line_id", "line", fields.alias("_f"))
    ident = strict_int(F.get("_f", 0))
    reason = F.when(F.size("_f") < 3, F.lit("too_few_fields")).when(ident.isNull(), F.lit("bad_id"))
    return base.select(
        "line_id",
        ident.alias("id"),
        F.get("_f", 1).alias("op_type"),
        F.get("_f", 2).alias("tid"),
        "line",
        reason.alias("reason"),
    )


def parse_id_text(lines: DataFrame, id_name: str, text_name: str) -> DataFrame:
    """``<int> <text>`` lines: a 32-bit integer and the second field kept
    exactly; fewer than two fields or a bad integer sets ``reason``."""
    fields = space_fields(F.col("line"))
    base = lines.select("line_id", "line", fields.alias("_f"))
    ident = strict_int(F.get("_f", 0))
    reason = F.when(F.size("_f") < 2, F.lit("too_few_fields")).when(ident.isNull(), F.lit("bad_id"))
    return base.select(
        "line_id",
        ident.alias(id_name),
        F.get("_f", 1).alias(text_name),
        "line",
        reason.alias("reason"),
    )


def parse_int_line(lines: DataFrame, name: str = "a") -> DataFrame:
    """Whole-line 32-bit integers (digits with an optional minus, nothing else)."""
    value = strict_int(F.col("line"))
    return lines.select(
        "line_id",
        value.alias(name),
        "line",
        F.when(value.isNull(), F.lit("not_int32")).alias("reason"),
    )


def good(parsed: DataFrame) -> DataFrame:
    """Usable rows, without the raw line and reason."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "line")


def bad(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull())
