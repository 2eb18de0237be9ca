"""A stored table with one text-array column per element path, fed from a stream.

Layout of a table::

    <table>/catalogue   paths and their columns, added to by every micro-batch with new ones
    <table>/rows        one folder per micro-batch, with the columns of the paths it has texts at

A path's column is named by a digest of the path, so its name never depends on what
came before, and paths that differ in case alone stay apart. A path exists once some
message has a text there that isn't blank; what a micro-batch finds at other paths is
kept in a map, and moves to their columns when the table is read. So no file is ever
rewritten when a path appears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msgshred.functions import xml as X
from msgshred.sinks import store
from msgshred.sources.messages import decoded, spread
from msgshred.streaming.jobs import ENVELOPE_KEYS, drain, topic_stream

CATALOGUE = "path string, column string"
_KEYS, _OTHERS = "topic string, id int, timestamp timestamp", "others map<string,array<string>>"


def path_column(path: Column) -> Column:
    """The name of a path's column."""
    return F.concat(F.lit("p_"), F.substring(F.md5(path.cast("binary")), 1, 20))


def shred_to_columns(spark: SparkSession, folder: str, table: str, checkpoint: str, topic: str | None = None, max_files: int | None = 64) -> StreamingQuery:
    """Add every well-formed message of the topic stream to the wide table; others are skipped.

    Both writes of a micro-batch are skipped when they were done before, so a stop at any
    point neither loses nor repeats a row. ``max_files`` bounds each micro-batch.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = spread(batch).select(*ENVELOPE_KEYS, X.xml_path_texts(F.col("text")).alias("texts")).where("texts is not null").persist()
        try:
            texts = parsed.select(F.explode("texts").alias("path", "found")).where(F.exists("found", lambda t: ~X.is_blank(t)))
            found = texts.select("path", path_column(F.col("path")).alias("column")).distinct()
            store.publish(found, f"{table}/catalogue", "paths", batch_id)
            here = sorted(map(tuple, found.collect()))  # one row per distinct path
            paths = F.array(*[F.lit(p) for p, _ in here]).cast("array<string>")
            columns = [F.try_element_at("texts", F.lit(p)).alias(c) for p, c in here]
            others = F.map_filter("texts", lambda path, _texts: ~F.array_contains(paths, path)).alias("others")
            store.publish(parsed.select(*ENVELOPE_KEYS, *columns, others), f"{table}/rows", "rows", batch_id)
        finally:
            parsed.unpersist()

    stream = decoded(topic_stream(spark, folder, topic, max_files))
    return drain(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))


def read_catalogue(spark: SparkSession, table: str) -> dict[str, str]:
    """Every path that exists, with its column."""
    rows = store.read_store(spark, f"{table}/catalogue", CATALOGUE).distinct().collect()
    return {r["path"]: r["column"] for r in sorted(rows)}


def read_wide(spark: SparkSession, table: str) -> tuple[DataFrame, dict[str, str]]:
    """The wide table and its catalogue: a row per message, with ``topic, id, timestamp`` and
    an array of texts for each path, [] where a message has none."""
    catalogue = read_catalogue(spark, table)
    schema = ", ".join([_KEYS, *[f"{c} array<string>" for c in catalogue.values()], _OTHERS])
    rows, none = store.read_store(spark, f"{table}/rows", schema), F.array().cast("array<string>")
    columns = [F.coalesce(c, F.try_element_at("others", F.lit(path)), none).alias(c) for path, c in catalogue.items()]
    return rows.select(*ENVELOPE_KEYS, *columns), catalogue
