"""Path discovery and path shredding of XML message payloads.

Paths are discovered per document by one parse, exploded to (row, path) pairs
and counted with an ordinary ``groupBy``. The aggregation is partial on the
map side, so the shuffle carries one row per distinct path per task, not per
document; a hot topic or a path present in every document costs nothing
extra.

Shredding takes a path list fixed before the plan is built (a sample's paths)
or derived by Spark from the data itself (``shred_by_discovered_paths``). Every
document is parsed once into a map of path to texts, whatever the number of
paths.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgshred.functions import xml as X
from msgshred.session import run_folder


def leaf_paths(docs: DataFrame, text: str = "text", by: list[str] | None = None) -> DataFrame:
    """One row per path holding non-blank text: ``documents`` counts the rows containing it.

    ``by`` adds grouping columns (e.g. the topic). Malformed rows count nowhere.
    """
    keys = list(by or [])
    pairs = docs.select(*keys, F.explode(X.xml_text_paths(F.col(text))).alias("path"))
    return pairs.groupBy(*keys, "path").agg(F.count(F.lit(1)).alias("documents"))


def document_paths(document: str) -> list[str]:
    """Paths of one document, for a parameter such as a sample (parsed on the driver)."""
    paths = X.text_paths(document)
    if paths is None:
        raise ValueError("the sample is not a well-formed XML document")
    return paths


def shred_by_paths(docs: DataFrame, paths: list[str], keys: list[str], text: str = "text") -> DataFrame:
    """One row per input row and path: ``keys``, ``path`` and ``matches``.

    ``matches`` holds the direct text nodes of the elements at the path in
    document order, [] when there are none, and NULL for a payload that isn't a
    well-formed document.
    """
    paths_col = F.array(*[F.lit(p) for p in paths]) if paths else F.array().cast("array<string>")
    # Parse first, in its own projection, so each document is parsed once and
    # not once per output row; then build the (path, matches) pairs inside the
    # row, so the generated rows carry only their own texts.
    parsed = docs.select(*keys, X.xml_path_texts(F.col(text)).alias("_texts"))
    texts = F.col("_texts")
    empty = F.array().cast("array<string>")
    pairs = F.transform(
        paths_col,
        lambda p: F.struct(
            p.alias("path"),
            F.when(texts.isNotNull(), F.coalesce(F.try_element_at(texts, p), empty)).alias("matches"),
        ),
    )
    return parsed.select(*keys, F.inline(pairs))


def extract_path(docs: DataFrame, path: str, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``matches``: the texts at one path per row (see ``shred_by_paths``)."""
    parsed = docs.select(*keys, X.xml_path_texts(F.col(text)).alias("_texts"))
    texts = F.col("_texts")
    matches = F.when(
        texts.isNotNull(), F.coalesce(F.try_element_at(texts, F.lit(path)), F.array().cast("array<string>"))
    )
    return parsed.select(*keys, matches.alias("matches"))


def shred_by_discovered_paths(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Shred by every path that holds non-blank text somewhere in ``docs``.

    One row per input row and path with at least one text node there. The documents
    are parsed once, into a stored table of these rows; the paths with non-blank
    text are found in it. Spark picks the semi-join by the bytes of that set and
    splits a path that a large share of documents contain.
    """
    spark, stored = docs.sparkSession, run_folder(docs.sparkSession, "path-texts")
    pairs = docs.select(*keys, F.explode(X.xml_path_texts(F.col(text))).alias("path", "matches"))
    pairs.write.parquet(stored)
    kept = spark.read.schema(pairs.schema).parquet(stored)
    found = kept.where(F.exists("matches", lambda t: ~X.is_blank(t))).select("path").distinct()
    return kept.join(found, "path", "left_semi").select(*keys, "path", "matches")


_ATTRIBUTE_TEST = re.compile(r"^(.*)\.@([^=\[\]]+)=\[(.*)\]$", re.DOTALL)


def dotted_path_select(docs: DataFrame, dotted: str, keys: list[str], text: str = "text") -> DataFrame:
    """Texts selected by a dotted path such as ``Entity.Field`` or ``Entity.Field.@id=[4]``.

    Dots separate element local names from the root. A last part ``@a=[v]``
    keeps only the elements whose attribute ``a`` equals ``v`` exactly.
    """
    test = _ATTRIBUTE_TEST.match(dotted)
    parts = (test.group(1) if test else dotted).split(".")
    if any(not p or p.startswith("@") for p in parts):
        raise ValueError(f"not a dotted element path: {dotted!r}")
    path = "/".join(parts)
    if not test:
        return extract_path(docs, path, keys, text)
    attribute, value = test.group(2), test.group(3)
    parsed = docs.select(*keys, X.xml_tree(F.col(text)).alias("_tree"))
    tree = F.col("_tree")

    def kept(e: Column) -> Column:
        return (e["path"] == F.lit(path)) & (F.try_element_at(e["attrs"], F.lit(attribute)) == F.lit(value))

    matches = F.when(tree.isNotNull(), F.flatten(F.transform(F.filter(tree["elements"], kept), lambda e: e["texts"])))
    return parsed.select(*keys, matches.alias("matches"))
