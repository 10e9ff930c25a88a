"""Delimited-text cells as native column expressions.

A line is cut at delimiters that lie outside double quotes. A quoted cell may
hold the delimiter, and two double quotes inside it stand for one. Cells keep
their text exactly: no trimming.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands for text that must not be split; a digit after it says which.
_MARK = "\u0001"


def split_cells(line: Column, sep: str = ",") -> Column:
    """Raw cells of a line (quotes kept); a delimiter counts only outside quotes.

    Every second piece between double quotes is quoted text. Its delimiters are
    marked, the line is cut at the others, and the marks are undone."""
    escaped = F.replace(line, F.lit(_MARK), F.lit(f"{_MARK}0"))
    marked = F.transform(
        F.split(escaped, '"', -1),
        lambda piece, i: F.when(i % 2 == 1, F.replace(piece, F.lit(sep), F.lit(f"{_MARK}1"))).otherwise(piece),
    )
    cells = F.split(F.array_join(marked, '"'), re.escape(sep), -1)
    cells = F.when(
        F.instr(line, '"') + F.instr(line, _MARK) == 0, F.split(line, re.escape(sep), -1)
    ).otherwise(F.transform(cells, _unmarked(sep)))
    return cells


def _unmarked(sep: str):
    return lambda cell: F.replace(F.replace(cell, F.lit(f"{_MARK}1"), F.lit(sep)), F.lit(f"{_MARK}0"), F.lit(_MARK))


def _inner(raw: Column) -> Column:
    return F.substring(raw, F.lit(2), F.length(raw) - 2)


def is_quoted(raw: Column) -> Column:
    """A cell in quotes whose inner quotes are all doubled."""
    wrapped = (F.length(raw) >= 2) & F.startswith(raw, F.lit('"')) & F.endswith(raw, F.lit('"'))
    return wrapped & (F.instr(F.replace(_inner(raw), F.lit('""'), F.lit("")), '"') == 0)


def unquote(raw: Column) -> Column:
    """The text a cell stands for: quotes removed, doubled quotes made single."""
    return F.when(is_quoted(raw), F.replace(_inner(raw), F.lit('""'), F.lit('"'))).otherwise(raw)


def all_well_formed(cells: Column) -> Column:
    return F.forall(cells, lambda c: (F.instr(c, '"') == 0) | is_quoted(c))


def quote_if_needed(text: Column, sep: str = ",", also: str | None = None) -> Column:
    """Quote a cell that holds the delimiter or a double quote (or matches the
    extra regex ``also``), doubling inner quotes; leave other cells bare."""
    needs = F.instr(text, sep) > 0
    needs = needs | (F.instr(text, '"') > 0)
    if also:
        needs = needs | text.rlike(also)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(text)
