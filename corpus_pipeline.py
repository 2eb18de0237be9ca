"""From raw documents to token files: clean, deduplicate, decontaminate, mix, encode.

``STAGES`` lists the stages in order. Each is a function of the session, the
documents that the stage before kept, and the folder of tables; all but the last
return documents. ``run`` applies them, keeping each result as Parquet so that a
lost executor never costs more than one stage's tasks. A stage begins when the
result of the one before it is written, so the tables that one needed on its way
are deleted then.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgshred.llm import decontaminate, mixing, ngram_join, quality, token_files
from msgshred.llm.queries import SOURCE_WEIGHTS
from msgshred.llm.tables import read_table, recorded, remove_stored, stored
from msgshred.session import run_folder


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_passing: list[str] = []  # tables on the way to the latest stage's result


def stage(run_stage: Stage) -> Stage:
    """A stage that first deletes what the stage before it left on its way."""

    @wraps(run_stage)
    def begin(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if run_stage.__name__ == STAGES[0][1].__name__:
            _passing.clear()  # an earlier run's last result may still be read
        remove_stored(spark, _passing)
        with recorded(_passing):
            return run_stage(spark, docs, sf_dir)

    return begin


@stage
def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that the quality rules reject."""
    kept = quality.clean_documents(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@stage
def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


@stage
def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@stage
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their weighted shares."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


@stage
def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; returns each document's place in them."""
    folder = run_folder(spark, "corpus-tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = token_files.write_token_files(docs, folder, tokenizer, end_id=2)
    placed = token_files.read_token_files(manifest, folder, token_files.crc32_of_ids)
    return placed.withColumnRenamed("summary", "ids_crc32").withColumn("folder", F.lit(folder))


STAGES = [
    ("quality rules", clean),
    ("n-gram Jaccard join", deduplicate),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("mixing sources to target weights", mix),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    finished: list[str] = []
    for _, run_stage in STAGES[:-1]:
        with recorded(written := []):
            kept = run_stage(spark, docs, sf_dir)
            written.clear()
            docs = stored(kept, "corpus-stage")
        remove_stored(spark, finished)
        finished = written
    placed = STAGES[-1][1](spark, docs, sf_dir)  # has read all documents by now
    remove_stored(spark, finished)
    return placed
