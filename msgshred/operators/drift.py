"""Schema drift: the fields of XML payloads and their types, per day.

Each payload gives a summary of its fields (``msgshred.operators.record_types``), and one
aggregation adds the summaries up per day. An element that occurs more than once under
one parent makes its field repeated, an array in an inferred schema. Comparing each day
with the previous day that had the field shows where the schema drifts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgshred.operators.record_types import all_kinds, found_places


def widest(kinds: Column) -> Column:
    """The type that holds every kind of value in the set: a record stays a record, numbers widen
    to double and dates to timestamp, any other mix is text; blank values say nothing."""
    found = F.array_remove(kinds, "")

    def only(*types: str) -> Column:
        return F.forall(found, lambda kind: kind.isin(*types))

    return (
        F.when(F.size(found) == 0, "string")
        .when(F.array_contains(found, "struct"), "struct")
        .when(F.size(found) == 1, F.try_element_at(found, F.lit(1)))
        .when(only("bigint", "double"), "double")
        .when(only("date", "timestamp"), "timestamp")
        .otherwise("string")
    )


def field_types_by_day(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per (day, path): type, repeated, documents, and whether it drifted from the prior day.

    Paths lead from the root's element; ``@name`` is an attribute and ``#text`` text beside attributes or children.
    """
    found = found_places(docs, text, "day").where("place != ''")
    per_day = found.groupBy("day", F.substring("place", 2, 1 << 30).alias("path")).agg(
        all_kinds(), F.max("repeated").alias("repeated"), F.sum("documents").alias("documents")
    )
    typed = per_day.select("day", "path", widest(F.col("kinds")).alias("type"), "repeated", "documents")
    prior = F.lag(F.struct("type", "repeated")).over(Window.partitionBy("path").orderBy("day"))
    return typed.select("*", (~prior.eqNullSafe(F.struct("type", "repeated"))).alias("drift"))
