"""Stored tables that are changed part by part, each change in one step.

Layout::

    <table>/data/<change>/part=<name>/*.parquet   rows, never changed once written
    <table>/versions/<number>.json                which folder holds each part

A change writes new folders for the parts it touches and then one small version
file, which names them and the untouched parts' folders as they were. Readers take
the highest version, so they see a change whole or not at all, and a change that
stops halfway changes nothing. Two changes at once would write the same version
file: one succeeds, and the other starts again from what that one left. So the work
of a change grows with the parts it touches and not with the table.

Parts are a bounded number of hash buckets or days. Their names are short texts of
letters, digits and ``-``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgshred import storage

PART = "part"


@dataclass(frozen=True)
class Version:
    """What a table consists of: a folder for each part, and batches that were taken into it."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    taken: list[str] = field(default_factory=list)


def bucket(*keys: str | Column, buckets: int) -> Column:
    """The part that rows with these keys belong to, one of ``buckets``."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")


def part_names(rows: DataFrame) -> list[str]:
    """The distinct parts of some rows."""
    return sorted(r[0] for r in rows.select(PART).distinct().collect())


def current(spark: SparkSession, table: str) -> Version:
    """The table's latest version; an empty one before the first change."""
    names = [n for n in storage.list_names(spark, f"{table}/versions") if n[0].isdigit()]
    return Version(**json.loads(storage.read_text(spark, f"{table}/versions/{names[-1]}"))) if names else Version()


def read(spark: SparkSession, table: str, schema: T.StructType | str, parts: Iterable[str] | None = None, version: Version | None = None) -> DataFrame:
    """The rows of a table, or of some of its ``parts``, with the columns of ``schema``."""
    version = version or current(spark, table)
    wanted = version.parts if parts is None else [p for p in parts if p in version.parts]
    folders = [f"{table}/{version.parts[p]}" for p in wanted]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def put(rows: DataFrame, table: str, base: Version, touched: Iterable[str], taken: Iterable[str] = ()) -> bool:
    """Replace the ``touched`` parts by ``rows``, which name theirs in ``part``; False if the table is no longer at ``base``."""
    spark, change = rows.sparkSession, f"data/{uuid.uuid4().hex}"
    # even files, and no task that gets a whole large part
    rows.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{table}/{change}")
    written = {n.removeprefix(f"{PART}="): f"{change}/{n}" for n in storage.list_names(spark, f"{table}/{change}") if n.startswith(f"{PART}=")}
    gone = set(touched)
    if not written.keys() <= gone:
        raise ValueError(f"rows of parts that the change doesn't touch: {sorted(written.keys() - gone)}")
    kept = {p: folder for p, folder in base.parts.items() if p not in gone}
    version = {"number": base.number + 1, "parts": kept | written, "taken": [*base.taken, *taken]}
    return storage.write_text(spark, f"{table}/versions/{version['number']:012d}.json", json.dumps(version))


def change(spark: SparkSession, table: str, rewrite: Callable[[Version], tuple[DataFrame, list[str]] | None]) -> bool:
    """Change a table: ``rewrite`` gives the new rows and the touched parts for the version it gets, or None for no change.

    It is called again when another change came first. True if the table has changed.
    """
    while True:
        base = current(spark, table)
        new = rewrite(base)
        if new is None or not new[1]:
            return False
        if put(new[0], table, base, new[1]):
            return True
