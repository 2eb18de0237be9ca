"""Large sets of keyed numbers, moved between tasks as packed arrays.

A task that has millions of keyed values sends one row per bucket of keys, each
with the values of that bucket as packed arrays, instead of one row per value.
All values of a key meet in the task that gets its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def bucket_count(spark: SparkSession) -> int:
    """Buckets to deal keys into: a few for each shuffle partition, so their number follows the cluster's setting."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(keys: np.ndarray, buckets: int, **arrays: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows ``bucket`` and the packed ``arrays``, one per bucket that has keys; arrays keep their order inside it."""
    if not len(keys):
        return
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    filled = np.flatnonzero(np.diff(edges))
    sorted_ = {k: a[order] for k, a in arrays.items()}
    yield pa.RecordBatch.from_arrays(
        [pa.array(filled.astype(np.int32)), *(pa.array([a[edges[i] : edges[i + 1]].tobytes() for i in filled], pa.binary()) for a in sorted_.values())],
        names=["bucket", *arrays],
    )


def unpack(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """All packed values of a binary column, one after another."""
    return np.frombuffer(b"".join(v.as_buffer() for v in column if v.is_valid), dtype=kind)
