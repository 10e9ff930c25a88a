"""JSON payload decoding with Spark's variant type.

A payload is parsed once with ``try_parse_json`` and cast to a struct of the
wanted top-level fields, each kept as a small variant. The cast yields null
unless the payload is a JSON object, and each field keeps its JSON type, so
rules such as "text only" or "integers only" are checked on the small field
variant rather than by walking the whole document again. Field order in the
text does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def accept_repeated_names(spark: SparkSession) -> None:
    """Let objects that repeat a name be parsed in this session; the last value
    of the name counts. Without it Spark's parser refuses such objects."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def utf8_text(payload: Column) -> Column:
    """The payload as text when it is valid UTF-8, else null."""
    return F.when(F.is_valid_utf8(payload), payload.cast("string"))


def object_fields(text: Column, fields: Sequence[str]) -> Column:
    """Struct of the named top-level fields of a JSON object, each a variant
    (JSON null is a variant null, a missing field is SQL null); null when the
    text is not one JSON object."""
    schema = "struct<" + ",".join(f"`{f}`:variant" for f in fields) + ">"
    return one_json_value(text, schema)


def one_json_value(text: Column, as_type: str = "variant") -> Column:
    """A text that is exactly one JSON value, as ``as_type``; null otherwise.

    The parser stops after the first value and ignores what follows. So the text
    is parsed as the first element of an array whose second one is our own. That one
    is missing, or another, if the text ends the array early or holds several values;
    it depends on the text and cannot be part of it.

    Both elements are read unconditionally, since Spark parses the text once more for
    each branch of a conditional expression that uses it."""
    check = F.xxhash64(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), check.cast("string"), F.lit("]")))
    complete = F.try_variant_get(whole, "$[1]", "bigint") == check
    return F.get(F.array(F.try_variant_get(whole, "$[0]", as_type)), F.when(complete, 0))


def utf8_json_object(payload: Column) -> Column:
    """Variant of a binary payload that is UTF-8 text holding one JSON object;
    null for invalid UTF-8, unparsable or truncated text, arrays and scalars."""
    parsed = one_json_value(utf8_text(payload))
    return F.when(F.try_variant_get(parsed, "$", "map<string,variant>").isNotNull(), parsed)


def kind(node: Column) -> Column:
    """JSON type of a variant node: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID (JSON null), ARRAY<...>, OBJECT<...>; null when missing."""
    return F.schema_of_variant(node)


def node_text(node: Column, node_kind: Column | None = None) -> Column:
    """A text node, exactly as written; null when missing or not text.
    ``node_kind`` may pass the node's precomputed ``kind``."""
    k = kind(node) if node_kind is None else node_kind
    return F.when(k == "STRING", F.try_variant_get(node, "$", "string"))


def node_integer(node: Column, node_kind: Column | None = None) -> Column:
    """An integer node as BIGINT; null when missing, not an integer or too wide."""
    k = kind(node) if node_kind is None else node_kind
    return F.when(k == "BIGINT", F.try_variant_get(node, "$", "bigint"))


def _integer_text_to_long(text: Column) -> Column:
    """'-12' or '+12' (already validated) to BIGINT; null if it is too wide."""
    return F.regexp_replace(text, r"^\+", "").try_cast("bigint")


def lenient_long(node: Column, node_kind: Column | None = None) -> Column:
    """Coerce a JSON node to a BIGINT integer.

    * a JSON integer is itself; a fraction is truncated toward zero
    * text holding an optionally signed integer is that integer
    * ``true`` is 1, ``false`` 0
    * null, other text, arrays, objects or a missing node give 0

    Numbers too wide for BIGINT give null. ``node_kind`` may pass the node's
    precomputed ``kind``.
    """
    k = kind(node) if node_kind is None else node_kind
    as_text = F.try_variant_get(node, "$", "string")
    as_double = F.try_variant_get(node, "$", "double")
    integer_part = F.regexp_extract(as_text, r"^(-?[0-9]+)", 1)
    return (
        F.when(k.isNull(), F.lit(0).cast("bigint"))
        .when(k == "BIGINT", F.try_variant_get(node, "$", "bigint"))
        .when(k == "BOOLEAN", F.try_variant_get(node, "$", "boolean").cast("bigint"))
        .when(
            k == "STRING",
            F.when(as_text.rlike(r"\A[+-]?[0-9]+\z"), _integer_text_to_long(as_text)).otherwise(
                F.lit(0).cast("bigint")
            ),
        )
        .when(k.startswith("DECIMAL"), _integer_text_to_long(integer_part))
        .when(
            k == "DOUBLE",
            F.when(F.abs(as_double) < F.lit(2.0**63), as_double.cast("bigint")),
        )
        .otherwise(F.lit(0).cast("bigint"))
    )


def fits_int32(value: Column) -> Column:
    return value.between(INT32_MIN, INT32_MAX)
