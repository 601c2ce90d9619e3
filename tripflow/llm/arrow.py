"""Run a function over Arrow batches on the executors, with this package at hand there."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PACKAGE = Path(__file__).resolve().parent.parent
#: What a batch is cut into, so a task's memory follows this or its longest text.
SLICE_BYTES = 2 << 20
_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send this package's source to the executors, once for each application."""
    context = spark.sparkContext
    if context.applicationId not in _sent and PACKAGE.is_dir():
        _sent.add(context.applicationId)
        folder = tempfile.mkdtemp(prefix="tripflow-package-")
        context.addPyFile(shutil.make_archive(f"{folder}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name))


def add_column(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    """The batch with a column of this name put last."""
    kept = [i for i, n in enumerate(batch.schema.names) if n != name]
    return pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + [column],
                                      names=[batch.schema.names[i] for i in kept] + [name])


def slices(batches: Iterator[pa.RecordBatch], name: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into rows whose ``name`` column, text or binary, holds about ``SLICE_BYTES`` in all."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(ends):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE_BYTES, "right")))
            yield batch.slice(first, last - first)
            first = last


def map_batches(frame: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType | str) -> DataFrame:
    send_package(frame.sparkSession)
    return frame.mapInArrow(run, schema)


def with_columns(frame: DataFrame, columns: Callable[[pa.RecordBatch], list], kinds: dict[str, T.DataType | str]) -> DataFrame:
    """Add columns that ``columns`` makes from a few MB of rows at a time, in the order of ``kinds``.

    Columns that already have these names are replaced.
    """
    kept = frame.drop(*kinds)
    has_text = "text" in kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches) if has_text else batches:
            for name, column in zip(kinds, columns(batch)):
                batch = add_column(batch, name, column)
            yield batch

    fields = [T.StructField(n, T.DataType.fromDDL(k) if isinstance(k, str) else k) for n, k in kinds.items()]
    return map_batches(kept, run, T.StructType([*kept.schema, *fields]))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by their first column, never parting rows with the same value there.

    Comes with where each group begins, and at last the number of rows.
    """
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            names = batch.column(0).to_numpy()
            if not len(names) or held and names[-1] == held[0].column(0)[0].as_py():
                held += [batch] if len(names) else []
                continue
            last = int(np.searchsorted(names, names[-1]))
            held, rest = [*held, batch.slice(0, last)], [batch.slice(last)]
        else:
            rest = []
        rows = pa.Table.from_batches(held).combine_chunks() if held else ()
        held = rest
        if len(rows):
            names = rows.column(0).to_numpy()
            yield rows, np.concatenate([[0], np.flatnonzero(names[1:] != names[:-1]) + 1, [len(names)]])
