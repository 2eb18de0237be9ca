"""Helpers shared by the operators: reading tables, and keeping them between steps."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from msgshred import storage
from msgshred.session import run_folder


_shipped: set[str] = set()
_records: list[list[str]] = []


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that they need no install of it."""
    sc, package = spark.sparkContext, Path(__file__).parents[1]
    if sc.applicationId not in _shipped:
        sc.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name))
        _shipped.add(sc.applicationId)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy", by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return it as read from there.

    Later steps then start from files that every executor can reach, so a lost
    executor costs one task and not the whole lineage. With ``by``, the rows of each
    value of that column, the last one, are in a folder of their own, ``by=value``.
    """
    folder = f"{run_folder(df.sparkSession, name)}/table"
    for record in _records:
        record.append(folder)
    df.write.option("compression", compression).parquet(folder, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def recorded(folders: list[str]) -> Iterator[None]:
    """Add to ``folders`` every table that ``stored`` writes meanwhile."""
    _records.append(folders)
    try:
        yield
    finally:
        _records[:] = [r for r in _records if r is not folders]


def remove_stored(spark: SparkSession, folders: list[str]) -> None:
    """Delete recorded tables, once everything that reads them has been written."""
    while folders:
        storage.remove(spark, folders.pop())


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Delete what tasks exchanged as soon as each query run meanwhile has ended, not when the driver collects garbage.

    For steps that end in ``stored``: what comes after reads their tables.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
