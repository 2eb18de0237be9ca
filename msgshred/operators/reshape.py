"""Column selection over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def first_n_columns(*frames: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` columns, in order, of exactly one input table.

    More columns than the table has keeps them all. Any number of inputs other
    than one is an error: the selection is only defined for a single table.
    """
    if len(frames) != 1:
        raise ValueError(f"first_n_columns takes exactly one table, got {len(frames)}")
    if n < 0:
        raise ValueError("n must not be negative")
    (df,) = frames
    return df.select(*[f"`{c}`" for c in df.columns[:n]])
