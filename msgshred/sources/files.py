"""XML files in a folder tree: whole documents and lines.

Both read with Spark's text source, recursively, and report each row's file by
its path relative to the folder. A file is never split: a whole document is one
row, and its lines are numbered within the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgshred import storage


def _quote(text: str) -> str:
    return "".join("\\" + c if c in r"\.^$|?*+()[]{}" else c for c in text)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file under ``folder``: ``file_path`` (relative) and the whole ``text``."""
    raw = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    docs = raw.select(_relative(spark, folder).alias("file_path"), F.col("value").alias("text"))
    # Spark's scans skip zero-length files; they are documents too, with empty text.
    empty = storage.empty_files(spark, folder)
    if empty:
        docs = docs.unionByName(spark.createDataFrame([(p, "") for p in empty], "file_path string, text string"))
    return docs


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per text line of each file: ``file_path``, 1-based ``line_no`` and ``line``.

    Lines end at LF, CRLF or CR, which are not part of the line; a final line
    end does not start another line and an empty file has no lines.
    """
    docs = read_documents(spark, folder)
    parts = F.split(F.col("text"), "\r\n|\r|\n", -1)
    # The piece after a final line end (or the only piece of an empty file) is not a line.
    lines = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    exploded = docs.select("file_path", F.posexplode(lines).alias("_pos", "line"))
    return exploded.select("file_path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def _relative(spark: SparkSession, folder: str) -> Column:
    """Strip the folder's location from the scan's file URI, whatever slashes follow the scheme."""
    base = storage.qualified(spark, folder).rstrip("/")
    without_scheme = base.split(":", 1)[1].lstrip("/") if ":" in base else base.lstrip("/")
    pattern = "^[A-Za-z][A-Za-z0-9+.-]*:/*" + _quote(without_scheme) + "/"
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, pattern, "")
