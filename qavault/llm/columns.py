"""Small helpers that the text jobs share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

# A-Z to a-z; every other byte stays as it is.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z lower-cased; space and the bytes 9 to 13 part them."""
    return (text or "").encode().translate(LOWER).split()


BATCH_SETTING, BATCH_DEFAULT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let the session send Python at most 8 MB of rows at a time, unless it has a limit of its own.

    A task holds several copies of what it gets at once, in the JVM and in Python.
    """
    if spark.conf.get(BATCH_SETTING, BATCH_DEFAULT) == BATCH_DEFAULT:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def map_slices(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
               text: str = "text", slice_bytes: int = 8 << 20) -> DataFrame:
    """Apply ``fn`` to runs of rows that hold about ``slice_bytes`` of ``text`` each.

    A row is never cut: one longer than that is a run of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.binary_length(batch.column(text)).fill_null(0).to_pylist()
            start, held = 0, 0
            for i, size in enumerate(sizes):
                if held and held + size > slice_bytes:
                    yield fn(batch.slice(start, i - start))
                    start, held = i, 0
                held += size
            if start < len(sizes):
                yield fn(batch.slice(start))

    bound_batches(df.sparkSession)
    return df.mapInArrow(run, schema)
