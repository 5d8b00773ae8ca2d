"""Gapless numbers within keys of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Every key is dealt over this many buckets, so a key with a third of all rows is no single task's work.
BUCKETS = 1024


def number_within(df: DataFrame, key: str, order: list[str], name: str, buckets: int = BUCKETS) -> DataFrame:
    """Add ``name``: each row's number from 0 within its ``key``, without gaps.

    Rows are numbered within (key, bucket of ``order``), and each bucket starts
    where the earlier buckets of its key end. Rows that agree in ``order`` must
    agree in what the caller reads of them, or a repeated task could swap them.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(key, "_bucket").agg(F.count("*").alias("_size"))
    starts = sizes.select(key, "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(key, "_bucket").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(within))
        .join(starts, [key, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_row") - 1)
        .drop("_bucket", "_row", "_start")
    )
