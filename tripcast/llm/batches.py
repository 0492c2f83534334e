"""Small helpers for Arrow-batched text functions: bounded slices and memos."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tripcast.plans.workspace import workspace

# Text bytes a task holds at once, so memory does not depend on batch size.
SLICE_BYTES = 2_000_000


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder in the shared workspace and read it back.

    Later stages then start from files that survive lost executors, and the
    work above the write is done once. The folders stay until the user
    empties the checkpoint folder.
    """
    spark: SparkSession = df.sparkSession
    path = f"{workspace(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Each batch in slices of about ``SLICE_BYTES`` of text, with its texts as UTF-8.

    A null text is empty. A longer single text forms a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            part = batch.slice(start, stop - start)
            yield part, [t or b"" for t in texts.slice(start, stop - start).cast(pa.binary()).to_pylist()]
            start = stop


def int_lists(parts: list[np.ndarray]) -> pa.ListArray:
    """One Arrow list of 32-bit integers per array."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    flat = np.concatenate(parts) if parts else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.int32, copy=False)))


class Memo:
    """Results per distinct word, computed many at a time and kept within a limit.

    Python workers outlive a task, so each task clears its memos at its end.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 200_000) -> None:
        self.compute, self.limit, self.found = compute, limit, {}

    def cover(self, words: Iterable) -> dict:
        """The results of at least ``words``."""
        wanted = set(words)
        missing = wanted.difference(self.found)
        if len(self.found) + len(missing) > self.limit:
            self.found, missing = {}, wanted
        if missing:
            ordered = list(missing)
            self.found.update(zip(ordered, self.compute(ordered)))
        return self.found

    def clear(self) -> None:
        self.found = {}
