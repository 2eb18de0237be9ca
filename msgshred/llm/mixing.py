"""Mixing sources to target weights by repeating documents.

Words are totalled per source, each source's target share is turned into a
repetition rate, and each document is emitted floor(rate) times, plus once more
with probability equal to the rate's fraction. That last draw is a hash of the
document, so a rerun emits the same rows.

Everything is DataFrame expressions. A null text has no words; a null source is
a source of its own; repeated rows are separate documents that share one draw;
an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgshred.llm.positions import running_total
from msgshred.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """The number of runs of anything but white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(*columns: str, seed: int = 7) -> Column:
    """A number in [0, 1) that depends on the columns' values and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def cycled_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources in ``sizes`` (column ``source``) these weights in turn: by code point, null last."""
    placed = running_total(sizes, ["source"], F.lit(1), "place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return placed.withColumn("weight", F.element_at(cycle, (F.col("place") % len(weights) + 1).cast("int"))).drop("place")


def source_targets(sizes: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Targets and repetition rates from one row per source: ``source, source_size, weight``.

    The targets share the sum of all sizes by weight. One that would pass
    ``max_repeats`` times its source's size stops there, and the excess is
    shared by weight among the others until none is above. Each step of that
    loop is one aggregation; only its three totals reach the driver.
    """
    sizes = stored(sizes, "source-sizes")
    cap = F.col("source_size") * float(max_repeats)
    total = float(sizes.agg(F.sum("source_size")).first()[0] or 0)
    share, level = None, 0.0
    while share != level:
        share = level
        stops = F.col("weight") * F.lit(share) >= cap
        capped, weight = sizes.agg(F.sum(F.when(stops, cap)), F.sum(F.when(~stops, F.col("weight")))).first()
        if weight:
            level = max(share, (total - (capped or 0.0)) / weight)
    target = F.least(F.col("weight") * F.lit(level), cap)
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    return sizes.withColumn("target", target).withColumn("rate", rate)


def with_copies(docs: DataFrame, targets: DataFrame, coin: str, source: str = "source") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each row; they replace columns of those names.

    ``coin`` names a column in [0, 1) that decides the last, fractional copy.
    The join is on the source alone and one side has a row per source, so Spark
    broadcasts that side while it is small and splits a hot source otherwise.
    """
    docs = docs.drop("source_size", "target", "copies")
    rates = targets.select(F.col("source").alias("_mix_source"), "source_size", "target", F.col("rate").alias("_mix_rate"))
    whole = F.floor("_mix_rate")
    copies = whole + (F.col(coin) < F.col("_mix_rate") - whole).cast("long")
    joined = docs.join(rates, docs[source].eqNullSafe(rates["_mix_source"]), "left")
    return joined.withColumn("copies", F.coalesce(copies, F.lit(0))).drop("_mix_source", "_mix_rate")


def mix_sources(docs: DataFrame, weights: list[float], max_repeats: float = 3.0, seed: int = 7) -> DataFrame:
    """``docs`` (with ``doc_id, text, source``) repeated so that the sources' words reach their weighted shares."""
    sizes = docs.groupBy("source").agg(F.sum(word_count("text")).alias("source_size"))
    targets = source_targets(cycled_weights(sizes, weights), max_repeats)
    kept = docs.select(F.struct("*").alias("_mix_row"), "source", draw("doc_id", "text", seed=seed).alias("_mix_coin"))
    taken = with_copies(kept, targets, "_mix_coin").where("copies > 0")
    return taken.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_mix_row.*")


def mixing_report(docs: DataFrame, weights: list[float], max_repeats: float = 3.0, seed: int = 7) -> DataFrame:
    """Per document, what the mix takes: ``doc_id, size, source_size, target, taken`` (in words, repeats counted).

    Texts are read once, for their sizes; the rest works on the sizes alone.
    """
    sized = stored(
        docs.select("doc_id", "source", word_count("text").alias("size"), draw("doc_id", "text", seed=seed).alias("coin")),
        "document-sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cycled_weights(sizes, weights), max_repeats)
    return with_copies(sized, targets, "coin").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
