"""Running totals over a whole table in a given order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgshred.llm.tables import stored


def running_total(df: DataFrame, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``amount`` over all rows that come before each row in ``order``.

    Rows are range-partitioned, summed inside each partition, and shifted by the
    prefix sums of the partitions' totals; only those totals, one per
    partition, meet in a single task. Nulls in ``order`` come last, and rows that
    tie get distinct, adjacent places in an order that is fixed for the run.
    """
    ordering = [F.col(c).asc_nulls_last() for c in order]
    parts = stored(
        df.select(F.struct("*").alias("row"), amount.cast("long").alias("amount"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])
        .repartitionByRange(*[F.col(f"o{i}").asc_nulls_last() for i in range(len(order))])
        .withColumn("part", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id()),
        "running-total",
    )
    totals = parts.groupBy("part").agg(F.sum("amount").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(F.col("part"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    inside = (
        Window.partitionBy("part")
        .orderBy(*[F.col(f"o{i}").asc_nulls_last() for i in range(len(ordering))], "place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = parts.withColumn("inside", F.coalesce(F.sum("amount").over(inside), F.lit(0)))
    return summed.join(bases, "part").select("row.*", (F.col("base") + F.col("inside")).alias(name))
