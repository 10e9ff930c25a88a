"""Steps that the corpus operators share."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from rivulet.session import scratch_path
from rivulet.streaming.runner import ship_package

#: Bytes of text after which an output batch is handed on, so that a worker's
#: memory does not depend on how long the documents are.
BATCH_BYTES = 8 << 20


def map_arrow(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package available to the Python workers."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers stay for later tasks, so what a batch took goes back to the system.
        pa.set_memory_pool(pa.system_memory_pool())
        for batch in fn(batches):
            yield batch
            del batch
            give_back_memory()

    return df.mapInArrow(run, schema)


def give_back_memory() -> None:
    """Return freed memory to the operating system, where the C library can."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that none holds more than ``most`` bytes of
    ``column`` unless a single row does."""
    for batch in batches:
        start, size = 0, 0
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + n > most:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < batch.num_rows:
            yield batch.slice(start)


def one_list(values) -> pa.ListArray:
    """A column of one row that holds all ``values``."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays([0, len(values)], values)


def held_out(key: Column, modulus: int, remainder: int) -> Column:
    """True for rows kept from learning: crc32 of the key's text has the given
    remainder. A null key is never held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def tokenizer_dir() -> str:
    """The folder of public tokenizer files named by ``TOKENIZER_DIR``."""
    return os.environ["TOKENIZER_DIR"]


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    What follows neither repeats the work nor depends on the executors that did
    it. The table stays until that folder is cleared."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(schema: StructType, *names: str) -> list[StructField]:
    """The fields of a schema but for those names, whatever their case."""
    return [f for f in schema.fields if f.name.lower() not in names]


def with_columns(fields: list[StructField], **types: DataType) -> StructType:
    """A schema of ``fields`` followed by new nullable columns."""
    return StructType([*fields, *(StructField(n, t) for n, t in types.items())])


def unused(name: str, df: DataFrame) -> str:
    """``name``, or a variant of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
