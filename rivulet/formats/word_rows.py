"""Codecs for the nested word rows ``c1 STRUCT<word, upper_word>, word_len INT``
and the other small file-table formats, as native expressions over text lines.

Each decoder returns the decoded columns plus ``reason``: null for a line that
fits the schema, otherwise why it does not (the line is quarantined).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.formats.csv_cells import (
    all_well_formed,
    is_quoted,
    quote_if_needed,
    split_cells,
    unquote,
)
from rivulet.formats.json_rows import (
    int_field,
    int_ok,
    is_object,
    object_ok,
    text_field,
    text_ok,
)
from rivulet.functions.json_values import accept_repeated_names, one_json_value
from rivulet.functions.text import strict_int

CHILD_SEP = ";"
FLAT_NULL = "null"
WORD_STRUCT = "struct<word:string,upper_word:string>"


def in_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Lines whose file lies directly in ``folder``; the substring test is
    pushed to the Parquet scan, the exact test runs after it."""
    return lines.filter(F.col("path").contains(f"/{folder}/")).filter(
        F.element_at(F.split("path", "/"), -2) == F.lit(folder)
    )


def _first_failure(*checks: tuple[Column, str]) -> Column:
    expr = None
    for ok, reason in checks:
        expr = F.when(~ok, F.lit(reason)) if expr is None else expr.when(~ok, F.lit(reason))
    return expr


def _raw(i: int) -> Column:
    """Raw text of cell ``i`` of the ``_cells`` column (null past the end)."""
    return F.get(F.col("_cells"), i)


def _text(i: int) -> Column:
    """Unquoted text of cell ``i`` (from the ``_t`` column)."""
    return F.get(F.col("_t"), i)


def _cells_of(lines: DataFrame, sep: str = ",", skip_empty: bool = False) -> DataFrame:
    """The line's columns (except ``line``) plus ``_cells`` (raw cells) and
    ``_t`` (their unquoted texts). The split runs once per line: it is
    referenced twice, so the optimizer keeps it in its own projection."""
    keep = [c for c in lines.columns if c != "line"]
    source = lines.filter(F.col("line") != "") if skip_empty else lines
    cells = source.select(*keep, split_cells(F.col("line"), sep).alias("_cells"))
    return cells.select(*keep, "_cells", F.transform("_cells", unquote).alias("_t"))


def _settle(base: DataFrame, keep: list[str], values: dict[str, Column], reason: Column) -> DataFrame:
    """Evaluate the decoded values and the quarantine reason once per line.

    They are produced by one generator (``inline`` of a one-element array), so
    a later filter on ``reason`` stays above it instead of being pushed down
    and re-evaluating the parse. Values of quarantined lines are nulled."""
    produced = base.select(
        *keep, F.inline(F.array(F.struct(*[v.alias(n) for n, v in values.items()], reason.alias("reason"))))
    )
    ok = F.col("reason").isNull()
    return produced.select(*keep, *[F.when(ok, F.col(n)).alias(n) for n in values], "reason")


def _is_null(i: int) -> Column:
    return _text(i) == F.lit(FLAT_NULL)


# ---------------------------------------------------------------- JSON lines


def decode_word_json(lines: DataFrame) -> DataFrame:
    """JSON-lines word rows. Empty lines are skipped; a line that is not one JSON
    object, or holds a value of the wrong JSON type, is quarantined. Missing
    fields and JSON nulls give null; extra fields are ignored, and of a repeated
    name the last value counts."""
    accept_repeated_names(lines.sparkSession)
    keep = [c for c in lines.columns if c != "line"]
    parsed = lines.filter(F.col("line") != "").select(*keep, one_json_value(F.col("line")).alias("_v"))
    v = F.col("_v")
    reason = (
        F.when(v.isNull() | ~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not_json_object"))
        .when(~object_ok(v, "$.c1"), F.lit("c1_not_object"))
        .when(~text_ok(v, "$.c1.word"), F.lit("word_not_text"))
        .when(~text_ok(v, "$.c1.upper_word"), F.lit("upper_word_not_text"))
        .when(~int_ok(v, "$.word_len"), F.lit("word_len_not_int"))
    )
    c1 = F.when(
        is_object(v, "$.c1"),
        F.struct(
            text_field(v, "$.c1.word").alias("word"),
            text_field(v, "$.c1.upper_word").alias("upper_word"),
        ),
    ).cast(WORD_STRUCT)
    return _settle(parsed, keep, {"c1": c1, "word_len": int_field(v, "$.word_len")}, reason)


# ------------------------------------------------------------ nested CSV cells


def struct_cell(c1: Column) -> Column:
    """One cell per struct: children joined by ';', a null child as empty text,
    a null struct as an empty cell."""
    return F.when(c1.isNull(), F.lit("")).otherwise(
        F.concat(F.coalesce(c1["word"], F.lit("")), F.lit(CHILD_SEP), F.coalesce(c1["upper_word"], F.lit("")))
    )


def children_fit(c1: Column) -> Column:
    """A struct fits a cell when no child holds the child separator."""
    return c1.isNull() | (
        ~F.coalesce(F.instr(c1["word"], CHILD_SEP) > 0, F.lit(False))
        & ~F.coalesce(F.instr(c1["upper_word"], CHILD_SEP) > 0, F.lit(False))
    )


def encode_word_csv(rows: DataFrame, lead: list[str] | None = None) -> DataFrame:
    """``line`` = the row as nested CSV: struct cell, then word_len (empty when
    null). A cell holding a comma or a double quote is quoted with inner quotes
    doubled. Rows whose children hold ';' get ``reason`` = 'child_holds_separator'.
    ``lead`` columns, if given, are written as leading cells."""
    cells = [quote_if_needed(struct_cell(F.col("c1")))]
    cells.append(F.coalesce(F.col("word_len").cast("string"), F.lit("")))
    lead_cells = [quote_if_needed(F.col(c).cast("string")) for c in (lead or [])]
    reason = F.when(~children_fit(F.col("c1")), F.lit("child_holds_separator"))
    return rows.select(
        "*",
        F.concat_ws(",", *lead_cells, *cells).alias("line"),
        reason.alias("reason"),
    )


def _struct_from_cell(text: Column) -> tuple[Column, Column]:
    """(struct, ok) for a struct cell: empty cell is a null struct, otherwise
    exactly two ';'-separated children, an empty child being null."""
    parts = F.split(text, CHILD_SEP, -1)
    ok = (text == "") | (F.size(parts) == 2)
    word = F.nullif(F.get(parts, 0), F.lit(""))
    upper_word = F.nullif(F.get(parts, 1), F.lit(""))
    value = F.when(
        text != "", F.struct(word.alias("word"), upper_word.alias("upper_word"))
    ).cast(WORD_STRUCT)
    return value, ok


def decode_word_csv(lines: DataFrame, lead: int = 0) -> DataFrame:
    """Nested CSV word rows (after ``lead`` leading cells, kept as ``lead0``...).
    Empty lines are skipped; a wrong cell count, a struct cell without exactly
    two children, or a word_len that is not a 32-bit integer is quarantined."""
    keep = [c for c in lines.columns if c != "line"]
    base = _cells_of(lines, skip_empty=True)
    c1, c1_ok = _struct_from_cell(_text(lead))
    length_text = _text(lead + 1)
    length = strict_int(length_text)
    reason = _first_failure(
        (all_well_formed(F.col("_cells")), "bad_quotes"),
        (F.size("_cells") == lead + 2, "cell_count"),
        (c1_ok, "struct_children"),
        ((length_text == "") | length.isNotNull(), "word_len_not_int"),
    )
    values = {f"lead{i}": _text(i) for i in range(lead)}
    values.update({"c1": c1, "word_len": length})
    return _settle(base, keep, values, reason)


# ---------------------------------------------------------------- flat CSV


def decode_accounts(lines: DataFrame) -> DataFrame:
    """Headerless CSV ``id INT, name STRING``: exactly two cells, id a 32-bit
    integer; an empty unquoted cell is null; text kept exactly."""
    keep = [c for c in lines.columns if c != "line"]
    base = _cells_of(lines)
    ident = strict_int(_text(0))
    name = F.when((_raw(1) == "") & ~is_quoted(_raw(1)), F.lit(None).cast("string")).otherwise(_text(1))
    reason = _first_failure(
        (all_well_formed(F.col("_cells")), "bad_quotes"),
        (F.size("_cells") == 2, "cell_count"),
        (ident.isNotNull(), "id_not_int"),
    )
    return _settle(base, keep, {"id": ident, "name": name}, reason)


DOUBLE_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decode_flat_pipe(lines: DataFrame) -> DataFrame:
    """Pipe-delimited ``a INT | b DOUBLE | c STRING | d BOOLEAN | e BIGINT`` with
    null literal ``null`` (quoted or not). Wrong cell count or a cell not of its
    type quarantines the line."""
    keep = [c for c in lines.columns if c != "line"]
    base = _cells_of(lines, "|")
    a = strict_int(_text(0))
    b = F.when(_text(1).rlike(DOUBLE_TEXT), _text(1).try_cast("double"))
    d_text = F.lower(_text(3))
    d = F.when(d_text == "true", F.lit(True)).when(d_text == "false", F.lit(False))
    e = strict_int(_text(4), "bigint")
    reason = _first_failure(
        (all_well_formed(F.col("_cells")), "bad_quotes"),
        (F.size("_cells") == 5, "cell_count"),
        (_is_null(0) | a.isNotNull(), "a_not_int"),
        (_is_null(1) | b.isNotNull(), "b_not_double"),
        (_is_null(3) | d.isNotNull(), "d_not_boolean"),
        (_is_null(4) | e.isNotNull(), "e_not_bigint"),
    )
    values = {
        "a": F.when(~_is_null(0), a),
        "b": F.when(~_is_null(1), b),
        "c": F.when(~_is_null(2), _text(2)),
        "d": F.when(~_is_null(3), d),
        "e": F.when(~_is_null(4), e),
    }
    return _settle(base, keep, values, reason)


def _plain_number(col: Column) -> Column:
    """Decimal text of a double, without exponent notation; the text parses
    back to the same double.

    Where Spark writes an exponent, the decimal point is moved in the number's
    own digits: ``-1.5E-3`` becomes ``-0.0015``."""
    text = col.cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)([0-9]+)\.([0-9]+)E(-?[0-9]+)", i)
    digits = F.concat(part(2), F.regexp_replace(part(3), r"0+\z", ""))
    point = F.length(part(2)) + part(4).try_cast("int")
    moved = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits), F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits)), F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits))))
    )
    return F.when(F.instr(text, "E") > 0, F.concat(part(1), moved)).otherwise(text)


def encode_flat_pipe(rows: DataFrame) -> DataFrame:
    """``line`` = a|b|c|d|e with null written as ``null``. Text holding '|', a
    double quote or leading/trailing spaces is quoted with inner quotes doubled.
    The text ``null`` is written as is and decodes back to null."""
    def cell(col: Column) -> Column:
        return F.coalesce(col, F.lit(FLAT_NULL))

    c = F.col("c")
    c_cell = F.when(c.isNull(), F.lit(FLAT_NULL)).otherwise(
        quote_if_needed(c, "|", also=r"\A\s|\s\z")
    )
    return rows.select(
        *[x for x in rows.columns if x not in ("a", "b", "c", "d", "e")],
        F.concat_ws(
            "|",
            cell(F.col("a").cast("string")),
            cell(_plain_number(F.col("b"))),
            c_cell,
            cell(F.when(F.col("d"), F.lit("true")).when(~F.col("d"), F.lit("false"))),
            cell(F.col("e").cast("string")),
        ).alias("line"),
    )


def decode_tags(lines: DataFrame) -> DataFrame:
    """``c1 ARRAY<STRING>`` as ';'-joined words (empty cell = empty list) and
    ``c2 INT`` (empty = null)."""
    keep = [c for c in lines.columns if c != "line"]
    base = _cells_of(lines)
    c1 = F.when(_text(0) == "", F.array().cast("array<string>")).otherwise(F.split(_text(0), CHILD_SEP, -1))
    c2 = strict_int(_text(1))
    reason = _first_failure(
        (all_well_formed(F.col("_cells")), "bad_quotes"),
        (F.size("_cells") == 2, "cell_count"),
        ((_text(1) == "") | c2.isNotNull(), "c2_not_int"),
    )
    return _settle(base, keep, {"c1": c1, "c2": c2}, reason)


def decode_to_map(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Each non-empty line as a map from the leading declared column names to
    their cell text; more cells than columns quarantines the line."""
    keep = [c for c in lines.columns if c != "line"]
    base = _cells_of(lines, skip_empty=True)
    names = F.array(*[F.lit(c) for c in columns])
    n = F.size("_cells")
    record = F.map_from_arrays(F.slice(names, 1, n), F.col("_t"))
    reason = _first_failure(
        (all_well_formed(F.col("_cells")), "bad_quotes"),
        (n <= len(columns), "too_many_cells"),
    )
    return _settle(base, keep, {"record": F.when(n <= len(columns), record)}, reason)
