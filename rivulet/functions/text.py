"""Text splitting, tokenizing and strict number parsing as native column expressions.

Splitting follows the convention of line-oriented stream programs: split at a
pattern, drop trailing empty tokens, keep a leading one. An empty input gives
one empty token; an input made only of delimiters gives no token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters other than ASCII letters, digits and underscore.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"
SINGLE_SPACE = " "
INT32_TEXT = r"\A-?[0-9]+\z"


def split_keep_leading(col: Column, delimiter_regex: str) -> Column:
    """Split ``col`` at ``delimiter_regex`` with trailing empty tokens removed.

    ``"a b  "`` split at a space gives ``["a", "b"]``; ``" a"`` gives
    ``["", "a"]``; ``""`` gives ``[""]``; ``"   "`` gives ``[]``.
    """
    parts = F.split(col, delimiter_regex, -1)
    # One-element array: the split is evaluated once and then looked at twice.
    kept = F.transform(F.array(parts), lambda p: F.slice(p, 1, F.size(p) - _trailing_empty(p)))
    return F.when(col == "", F.array(F.lit(""))).otherwise(kept[0])


def _trailing_empty(parts: Column) -> Column:
    last_text = F.array_position(F.transform(F.reverse(parts), lambda t: t != ""), True)
    return F.when(last_text > 0, last_text - 1).otherwise(F.size(parts)).cast("int")


def word_tokens(line: Column) -> Column:
    """Lower-case a line and split it into word tokens (see module doc)."""
    return split_keep_leading(F.lower(line), NON_WORD_RUN)


def space_fields(line: Column) -> Column:
    """Split a line at every single space; consecutive spaces give empty fields."""
    return split_keep_leading(line, SINGLE_SPACE)


def strict_int(text: Column, type_name: str = "int") -> Column:
    """Parse text holding only digits with an optional minus; null otherwise,
    including numbers outside the target type's range."""
    return F.when(text.rlike(INT32_TEXT), text.try_cast(type_name))


def field(fields: Column, index: int) -> Column:
    """0-based element access that yields null past the end."""
    return F.get(fields, index)
