"""Stateful processors for ``transformWithStateInPandas``.

Each processor keeps named state per grouping key in the query's state store
(RocksDB), so the state is checkpointed with every micro-batch, restored after
a restart, and readable afterwards with the ``statestore`` data source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

COUNT_STATE = T.StructType([T.StructField("count", T.LongType())])


def _concat(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [f for f in rows if len(f)]
    if not frames:
        return pd.DataFrame()
    return frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)


class RunningCounter(StatefulProcessor):
    """Gives each block of a key's rows its ``start``: how many rows the key had
    in all blocks before it, across micro-batches.

    An input row stands for a whole block and holds its row count in ``size``.
    Blocks are taken in the order of the ``order`` columns, which identify them.
    The key's total is kept in the value state named ``count``. Rows themselves
    never come here, so a hot key brings only as many rows as it has blocks."""

    def __init__(self, key: str, order: list[str], size: str):
        self.key = key
        self.order = order
        self.size = size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", COUNT_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        blocks = _concat(rows)
        if blocks.empty:
            return
        blocks = blocks.sort_values(self.order, ignore_index=True)
        before = self.count.get()[0] if self.count.exists() else 0
        ends = before + blocks[self.size].astype("int64").cumsum()
        self.count.update((int(ends.iloc[-1]),))
        out = blocks[self.order].copy()
        out.insert(0, self.key, key[0])
        out["start"] = ends - blocks[self.size]
        yield out

    def close(self) -> None:
        pass


VALUE_STATE = T.StructType([T.StructField("value", T.IntegerType(), False)])
TIMES_STATE = T.StructType([T.StructField("time", T.LongType(), False)])


class CountAndTimes(StatefulProcessor):
    """Keeps, per key, a value state ``state`` = number of rows seen and a list
    state ``times`` = the epoch milliseconds of each row, appended chunk by
    chunk. Emits the key's new total after each micro-batch."""

    def __init__(self, time_col: str):
        self.time_col = time_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", VALUE_STATE)
        self.times = handle.getListState("times", TIMES_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        added = 0
        for chunk in rows:
            millis = chunk[self.time_col].astype("int64").tolist()
            if millis:
                self.times.appendList([(m,) for m in millis])
                added += len(millis)
        if not added:
            return
        total = int((self.state.get()[0] if self.state.exists() else 0) + added)
        self.state.update((total,))
        yield pd.DataFrame({"key": [key[0]], "value": [total]})

    def close(self) -> None:
        pass


DAY_US = 86_400_000_000
PACKED_STATE = T.StructType([T.StructField("packed", T.BinaryType(), False)])


def joined_runs(runs: np.ndarray, timeout_us: int) -> np.ndarray:
    """Runs (first, last receipt) in order, with those at most the timeout apart joined."""
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    reach = np.maximum.accumulate(runs[:, 1])
    starts = np.flatnonzero(np.append(True, runs[1:, 0] - reach[:-1] > timeout_us)[: len(runs)])
    return np.column_stack([runs[starts, 0], reach[np.append(starts[1:], len(runs)) - 1]]) if len(runs) else runs


def _silences(runs: np.ndarray) -> dict[int, int]:
    return dict(zip(runs[:-1, 1].tolist(), runs[1:, 0].tolist()))


class SilenceTracker(StatefulProcessor):
    """Per worker: the silences longer than a timeout, whatever order receipts come in.

    The state holds the worker's runs, stretches of receipts at most the timeout
    apart: a map ``runs`` from the day a run begins to that day's runs, and ``days``,
    the days in use. A receipt touches only the runs of its day and of the nearest
    days before and after it. It extends a run, joins two, or begins one of its own
    inside a silence, so a receipt that comes late revises the silence it falls in.

    Emits what changed: a silence by its ``silent_from_us``, with ``holds`` false
    when it is no longer one; and in a row without ``silent_from_us`` the worker's
    last receipt so far."""

    def __init__(self, timeout_us: int):
        self.timeout_us = timeout_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getValueState("days", PACKED_STATE)
        self.runs = handle.getMapState("runs", T.StructType([T.StructField("day", T.LongType(), False)]), PACKED_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        added = np.zeros((0, 2), np.int64)
        for chunk in rows:
            at = chunk["received_us"].to_numpy("int64")
            added = joined_runs(np.concatenate([added, np.column_stack([at, at])]), self.timeout_us)
        if not len(added):
            return
        days = np.frombuffer(self.days.get()[0], np.int64) if self.days.exists() else np.zeros(0, np.int64)
        first = np.maximum(np.searchsorted(days, added[:, 0] // DAY_US) - 1, 0)
        last = np.searchsorted(days, added[:, 1] // DAY_US, side="right") + 1
        near = sorted({day for a, b in zip(first, last) for day in days[a:b].tolist()})
        held = [np.frombuffer(self.runs.getValue((day,))[0], np.int64).reshape(-1, 2) for day in near]
        old = np.concatenate([np.zeros((0, 2), np.int64), *held])
        new = joined_runs(np.concatenate([old, added]), self.timeout_us)

        begun = new[:, 0] // DAY_US
        now = np.unique(begun)
        for day in now.tolist():
            self.runs.updateValue((day,), (new[begun == day].tobytes(),))
        for day in set(near) - set(now.tolist()):
            self.runs.removeKey((day,))
        kept = np.union1d(np.setdiff1d(days, near), now)
        if not np.array_equal(kept, days):
            self.days.update((kept.tobytes(),))

        before, after = _silences(old), _silences(new)
        out = [(start, None, False) for start in before.keys() - after.keys()]
        out += [(start, end, True) for start, end in after.items() if before.get(start) != end]
        if kept[-1] == now[-1]:
            out.append((None, int(new[-1, 1]), True))
        if out:
            starts, ends, holds = zip(*out)
            yield pd.DataFrame(
                {"worker": key[0], "silent_from_us": pd.array(starts, "Int64"), "resumed_at_us": pd.array(ends, "Int64"), "holds": holds}
            )

    def close(self) -> None:
        pass


def partial_counts(rows: DataFrame, key: str, time: str | None = None) -> DataFrame:
    """``key``, ``rows`` and, if ``time`` is given, the greatest of its values: one
    row per key of each Arrow batch. Counting before the shuffle leaves few rows of
    a hot key for the one task that keeps its state."""
    wanted = [("rows", "sum"), *([(time, "max")] if time else [])]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch]).append_column("rows", pa.array(np.ones(len(batch), np.int64)))
            counted = table.group_by(key).aggregate(wanted)
            columns = [counted[key], *(counted[f"{name}_{how}"] for name, how in wanted)]
            yield from pa.Table.from_arrays(columns, [key, *(name for name, _ in wanted)]).to_batches()

    fields = [rows.schema[key], T.StructField("rows", T.LongType()), *([rows.schema[time]] if time else [])]
    return rows.select(key, *([time] if time else [])).mapInArrow(count, T.StructType(fields))


class KeyCounter(StatefulProcessor):
    """Adds up the ``rows`` of each key (see ``partial_counts``) in a value state
    named ``count`` and emits the key's new total after each micro-batch."""

    def __init__(self, key: str):
        self.key = key

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", COUNT_STATE)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.count.update((int(initialState["count"].iloc[0]),))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        added = sum(int(chunk["rows"].sum()) for chunk in rows)
        if not added:
            return
        total = (self.count.get()[0] if self.count.exists() else 0) + added
        self.count.update((int(total),))
        yield pd.DataFrame({self.key: [key[0]], "count": [total]})

    def close(self) -> None:
        pass


DATED_COUNT_STATE = T.StructType([*COUNT_STATE.fields, T.StructField("last_us", T.LongType())])


class DatedCounter(StatefulProcessor):
    """A ``KeyCounter`` whose state also holds ``last_us``, the greatest ``time``
    among the rows it counted. It can take over the state of a ``KeyCounter``."""

    def __init__(self, key: str, time: str):
        self.key = key
        self.time = time

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", DATED_COUNT_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        total, last = self.count.get() if self.count.exists() else (0, None)
        for chunk in rows:
            total += int(chunk["rows"].sum())
            times = chunk[self.time].dropna()
            if len(times):
                last = max(int(times.max()), last if last is not None else int(times.max()))
        self.count.update((total, last))
        yield pd.DataFrame({self.key: [key[0]], "count": [total]})

    def close(self) -> None:
        pass
