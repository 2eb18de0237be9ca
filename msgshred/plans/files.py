"""Jobs over folders of XML export files (root ``HitExport``, one ``Hit`` per line).

Each takes the session and the folder to read. Loading keeps a table
under the session's checkpoint root: a reloaded file replaces its earlier rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgshred.functions import xml as X
from msgshred.operators.screening import number, whole_number
from msgshred.session import run_folder
from msgshred.sinks import merges, parts, store
from msgshred.sources.files import read_documents, read_lines
from msgshred.sources.messages import spread

LOADED_HITS = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("hit_id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("list_id", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("state", T.StringType()),
    ]
)


def xml_document_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per XML file under ``folder`` with its whole text."""
    return read_documents(spark, folder)


def xml_line_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of each XML file under ``folder``."""
    return read_lines(spark, folder)


def hit_fields(text: Column, cut: bool = False) -> Column:
    """The fields of every ``Hit`` element at any depth, in document order; NULL for a text that
    isn't well-formed, or with ``cut`` the Hits that are complete before it breaks off."""
    hits = X.xml_child_records(text, "Hit", ["ListId", "CheckName", "Threshold", "Score", "State"], anywhere=True, cut=cut)

    def attribute(hit: Column, element: str, name: str) -> Column:
        return F.try_element_at(F.try_element_at(hit["attrs"], F.lit(element)), F.lit(name))

    def content(hit: Column, element: str) -> Column:
        return F.try_element_at(hit["texts"], F.lit(element))

    return F.transform(
        hits,
        lambda h: F.struct(
            h["position"].alias("position"),
            whole_number(attribute(h, ".", "id")).alias("hit_id"),
            whole_number(attribute(h, ".", "entityId")).alias("entity_id"),
            content(h, "ListId").alias("list_id"),
            content(h, "CheckName").alias("check_name"),
            number(content(h, "Score")).alias("score"),
            number(content(h, "Threshold")).alias("threshold"),
            attribute(h, "State", "state").alias("state"),
        ),
    )


def xml_rowtag_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per complete ``Hit`` element in the files under ``folder``.

    Names are case-sensitive and texts stay as written. In a file that is cut
    off, the Hits before the cut count.
    """
    files = read_documents(spark, folder).select("file_path", hit_fields(F.col("text"), cut=True).alias("_hits"))
    rows = files.select("file_path", F.inline("_hits"))
    return rows.select("file_path", "hit_id", "entity_id", "list_id", "check_name", "threshold", "score", "state")


def load_export_hits(spark: SparkSession, folder: str, table: str, quarantine: str) -> DataFrame:
    """Load the Hits of every file under ``folder`` into ``table``; broken files go to ``quarantine``.

    A file is loaded only when its whole text is well-formed XML. Its rows replace
    those of an earlier load, so loading a folder again adds no copies, nor does a
    file that is still broken enter the quarantine again. Only the parts of the table
    that hold files of this load are rewritten.
    Every file is read and parsed once, into a staged table of its Hits.
    """
    run = run_folder(spark, "export_hits_load_stage")
    staged = spread(read_documents(spark, folder)).select("file_path", hit_fields(F.col("text")).alias("hits"))
    staged.write.parquet(f"{run}/files")
    files = spark.read.schema(staged.schema).parquet(f"{run}/files")
    known = store.read_store(spark, quarantine, "file_path string")
    broken = files.where("hits is null").join(known, "file_path", "left_anti")
    store.publish(
        broken.select("file_path", F.current_timestamp().alias("quarantined_at")), quarantine, "load", run.rsplit("/", 1)[-1]
    )
    part = parts.bucket("file_path", buckets=merges.BUCKETS).alias(parts.PART)
    touched = parts.part_names(files.select(part))

    def with_files(base: parts.Version):
        kept = parts.read(spark, table, LOADED_HITS, touched, base).join(files.select("file_path"), "file_path", "left_anti")
        return kept.unionByName(files.select("file_path", F.inline("hits"))).withColumn(parts.PART, part), touched

    parts.change(spark, table, with_files)
    return parts.read(spark, table, LOADED_HITS)


def export_hits_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of export files twice into a fresh table; the reload replaces, not adds."""
    run = run_folder(spark, "export_hits_load")
    load_export_hits(spark, folder, f"{run}/hits", f"{run}/quarantine")
    return load_export_hits(spark, folder, f"{run}/hits", f"{run}/quarantine")
