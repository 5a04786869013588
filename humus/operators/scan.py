"""Ordered per-key scans: the one place where rows are processed as a recurrence.

Three computations depend on their own previous output and cannot be written as
window functions: the restarting sequential test, the firmware's smoothing with
hold and send throttle, and the web gate whose blocks feed back into its rate
counters.  They all run through :func:`keyed_scan`: rows are hash-partitioned by
key, sorted within each partition by key and order, and streamed through a Python
step function in Arrow batches.  A step function keeps only the state of the
current key, so memory stays bounded however long a key's series is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BatchFn = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fn: BatchFn,
    schema: StructType | str,
    partitions: int | None = None,
) -> DataFrame:
    """Stream each key's rows, in ``order``, through ``fn``.

    ``fn`` receives the Arrow batches of one partition, sorted by ``keys`` then
    ``order``, and must reset its state whenever the key changes.
    """
    key_cols = [F.col(k) for k in keys]
    # The hash as key keeps this exchange even when `df` comes from a join on the keys, which adaptive
    # execution may turn into a broadcast that spreads a key over tasks.
    home = F.xxhash64(*key_cols)
    parted = df.repartition(partitions, home) if partitions else df.repartition(home)
    ordered = parted.sortWithinPartitions(*key_cols, *[F.col(c) for c in order])
    return ordered.mapInArrow(fn, schema)


def run_starts(keys: list) -> list[int]:
    """Indexes where a new key run begins in a sorted batch column (0 always included)."""
    starts = [0]
    for i in range(1, len(keys)):
        if keys[i] != keys[i - 1]:
            starts.append(i)
    return starts


def list_array(values, width: int, value_type: pa.DataType) -> pa.Array:
    """A list column of fixed ``width`` from a flat row-major numpy array."""
    import numpy as np

    n = len(values) // width if width else 0
    offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(values, type=value_type))
