"""The operators applied to a folder of tables: ``(spark, folder) -> DataFrame``.

Each function runs one operator over a whole table with production parameters
and returns its result per row, long values reduced to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgshred.llm import (
    collocations, decontaminate, mixing, ngram_join, packing, pitman_yor, quality, suffix_dedup, token_files, url_rules, warc,
)
from msgshred.llm.tables import read_table
from msgshred.session import run_folder

#: Weights that sources get in turn, by name.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix by source weights takes of every document."""
    return mixing.mixing_report(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def token_id_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in a token set that is written and read back."""
    target = run_folder(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = token_files.write_token_files(read_table(spark, folder, "documents"), target, tokenizer, end_id=2)
    return token_files.read_token_files(manifest, target, token_files.crc32_of_ids).withColumnRenamed("summary", "ids_crc32")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside a ten-word run of a benchmark item."""
    report = decontaminate.contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose four-word shingles are at least 85 % alike."""
    return ngram_join.near_duplicate_classes(read_table(spark, folder, "documents"), n=4, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of line-first cleaning for every document."""
    return quality.quality_report(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's capture, written to web archives and assembled from them again."""
    target = run_folder(spark, "archives")
    pages = read_table(spark, folder, "pages")
    captures = pages.select(F.col("page_id").alias("capture_id"), "url", F.col("html").cast("binary").alias("payload"))
    manifest = warc.write_archives(captures, target)
    rows = warc.assemble_transactions(warc.read_records(manifest, target, keep_payload=False))
    return rows.select(
        F.col("metadata.fields")["captureId"].cast("long").alias("page_id"),
        "response.payload_bytes", "response.payload_digest", "response.record_type",
        F.col("metadata.fields")["refersToCapture"].cast("long").alias("refers_to"),
    )


#: Host, beginning of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the rules, or by its aliases where no rule fits."""
    pages = read_table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules, url_rules.page_links(pages))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 100-byte strings leaves of every document."""
    cut = suffix_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a model of six sevenths of all documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return pitman_yor.score_texts(read_table(spark, folder, "documents"), held_out)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two to four words that stand out most in each language."""
    return collocations.find_collocations(read_table(spark, folder, "documents"))


def packed_windows(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in windows of 4096 tokens, with its checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.piece_checksums(packing.pack_documents(read_table(spark, folder, "documents"), tokenizer, end_id=2))
