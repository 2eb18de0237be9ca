"""Small file-system helpers over the Hadoop FileSystem API.

Publishing a batch, guarding against a replayed batch and reading the newest
version of a merged table need three things Spark's DataFrame writer lacks:
testing whether a path exists, listing a folder and renaming a folder into
place. They go through the same Hadoop FileSystem the session writes with, so
they work on HDFS and local disks alike. A rename is atomic on HDFS and local
disks; object stores copy instead, so there a reader may briefly see part of a
batch.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included)."""
    fs, jpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(jpath).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is missing."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths, relative to ``folder``, of the zero-length files in its tree.

    Spark's file scans skip zero-length files; callers that report every file
    add these back. Names starting with '_' or '.' are hidden, as in Spark.
    """
    fs, jpath = _fs_and_path(spark, folder)
    if not fs.exists(jpath):
        return []
    base = str(fs.makeQualified(jpath).toUri().getPath()).rstrip("/") + "/"
    found = []
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        if status.getLen() != 0:
            continue
        path = str(status.getPath().toUri().getPath())
        relative = path[len(base):] if path.startswith(base) else path
        if not any(part.startswith(("_", ".")) for part in relative.split("/")):
            found.append(relative)
    return sorted(found)


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move ``source`` to ``target`` unless that exists; False if it does, and nothing is moved then.

    The parent of ``target`` is created first. Of several jobs that move something
    to one target, one succeeds.
    """
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    fs.mkdirs(dst.getParent())
    sc = spark.sparkContext
    options = sc._gateway.new_array(getattr(sc._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(src), fs.makeQualified(dst), options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file whole or not at all; False if there is one at ``path`` already."""
    folder, _, name = path.rpartition("/")
    staged = f"{folder}/_{name}-{uuid.uuid4().hex}"
    fs, jpath = _fs_and_path(spark, staged)
    out = fs.create(jpath, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if rename(spark, staged, path):
        return True
    remove(spark, staged)
    return False


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself; nothing happens when it is missing."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)
