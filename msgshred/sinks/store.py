"""Message store: an append-only Parquet folder that publishers add whole batches to.

Layout::

    <store>/<publisher>-<batch>/part-*.parquet   published batches
    <store>/_staging/<run>/<publisher>-<batch>/  batches being written

A batch is written to ``_staging`` and renamed into place once complete.
Readers skip folders whose names start with ``_``, so they see a batch whole
or not at all. The published folder's name is the replay guard: a batch whose
folder already exists is not written again, before or after a restart.

Every published row gets a message id made of the publisher, the batch and a
row number, stored with the row and never recomputed on read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgshred import storage

STAGING = "_staging"


def batch_folder(store: str, publisher: str, batch: int | str) -> str:
    label = f"{batch:012d}" if isinstance(batch, int) else batch
    return f"{store.rstrip('/')}/{publisher}-{label}"


def is_published(spark: SparkSession, store: str, publisher: str, batch: int | str) -> bool:
    return storage.exists(spark, batch_folder(store, publisher, batch))


def message_ids(publisher: str, batch: int | str) -> F.Column:
    """Distinct ids for the rows of one batch: ``ID:<publisher>-<batch>:<row>``.

    The row number comes from the partition and the row's place in it, so a
    retried task writes the same ids.
    """
    label = f"{batch:012d}" if isinstance(batch, int) else batch
    return F.concat(F.lit(f"ID:{publisher}-{label}:"), F.monotonically_increasing_id().cast("string"))


def publish(df: DataFrame, store: str, publisher: str, batch: int | str) -> bool:
    """Write ``df`` as one batch of ``store``; False when that batch was already published."""
    spark = df.sparkSession
    final = batch_folder(store, publisher, batch)
    if storage.exists(spark, final):
        return False
    staging = batch_folder(f"{store.rstrip('/')}/{STAGING}/{uuid.uuid4().hex}", publisher, batch)
    df.write.parquet(staging)
    return storage.rename(spark, staging, final)  # False: another run was faster


def read_store(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """All published rows of ``store``; empty when nothing was published yet."""
    if not storage.exists(spark, store):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(store)
