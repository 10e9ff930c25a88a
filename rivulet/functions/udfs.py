"""User-defined functions: a call-counting scalar function with one-time
setup, and table functions for lateral joins and batched lookups.

Python runs only where user code is the point of the job; Arrow carries the
rows in batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.udtf import UserDefinedTableFunction

# One-time setup state of this Python worker process, filled on first use.
_WORKER = {"ready": False, "calls": 0}


def _setup_worker() -> None:
    if not _WORKER["ready"]:
        _WORKER["ready"] = True
        _WORKER["calls"] = 0


@pandas_udf(T.StringType())
def column_counter(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Called with (a, text of a): ``column:<text> count:<n>`` for a >= 0 and
    null for a < 0 or null, where n is this worker's running call number
    (1, 2, ...). Setup runs once per worker, before the first call."""
    _setup_worker()
    for values, texts in batches:
        out = []
        for a, text in zip(values, texts):
            if a is None or pd.isna(a) or a < 0:
                out.append(None)
            else:
                _WORKER["calls"] += 1
                out.append(f"column:{text} count:{_WORKER['calls']}")
        yield pd.Series(out, dtype=object)


@udtf(returnType=T.StructType([T.StructField("b", T.LongType())]), useArrow=True)
class TimesTen:
    """Table function returning one row, ``a * 10``, for each input ``a`` (a
    null row for a null input, so outer rows are kept)."""

    def eval(self, a):
        yield (None if a is None else a * 10,)


LOOKUP_ROW = T.StructType([T.StructField("item_id", T.IntegerType()), T.StructField("item_name", T.StringType())])

# The rows a demonstration item lookup returns for any id, in its order.
LOOKUP_NAMES = ["banana", "cat", "apple", "dog"]


def four_names(item_ids: list[int]) -> Iterator[tuple[int, str]]:
    """A synchronous lookup: for each id, the rows (id, name) for each name in ``LOOKUP_NAMES``."""
    return ((item_id, name) for item_id in item_ids for name in LOOKUP_NAMES)


def batched_lookup(find: Callable[[list[int]], Iterable[tuple[int, str]]], most: int = 1000) -> UserDefinedTableFunction:
    """A table function over a table of item ids, its first column, that calls
    ``find`` with up to ``most`` ids at a time and returns the rows that it finds.

    Call it with ``PARTITION BY``: each partition is looked up on its own, in one
    task, and its last call may hold fewer ids. Null ids are not looked up. ``find``
    may return any number of rows for an id, also none."""

    class Lookup:
        def __init__(self):
            self.waiting = []

        def eval(self, row):
            if row[0] is not None:
                self.waiting.append(row[0])
            if len(self.waiting) == most:
                yield from self.terminate()

        def terminate(self):
            ids, self.waiting = self.waiting, []
            if ids:
                yield from find(ids)

    return udtf(Lookup, returnType=LOOKUP_ROW)
