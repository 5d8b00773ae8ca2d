"""Aggregation helpers that stay balanced when one key is very hot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_count(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Distinct non-NULL ``value`` per ``keys``, safe under key skew.

    ``count(DISTINCT v) GROUP BY k`` shuffles on ``k`` alone, sending one row
    per distinct value of a hot key to a single task. De-duplicating on
    ``(k, v)`` first spreads the work by both columns; the count per ``k``
    then combines map-side, so each task sends one row per key.
    """
    return (
        df.where(F.col(value).isNotNull())
        .select(*keys, value)
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias(name))
    )


def side_by_side(first: DataFrame, *one_row: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns of one-row frames to every row of ``first``.

    Each of ``one_row`` holds at most one row (a global aggregate), so an
    equi-join on a constant key pairs it with every row; Spark broadcasts
    the one-row sides. ``how="left"`` keeps ``first``'s rows when a side
    is empty.
    """
    key = "_one_row"
    out = first.withColumn(key, F.lit(1))
    for frame in one_row:
        out = out.join(F.broadcast(frame.withColumn(key, F.lit(1))), key, how)
    return out.drop(key)
