"""Exact token counts: one histogram of document lengths answers every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyard.llm.tokens import encoder


def length_histogram(docs: DataFrame, spec: str) -> DataFrame:
    """``length, documents``: how many texts have how many ids. NULL and empty texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(spec)
        for batch in batches:
            for counts, _ in coder.encode(batch.column(0)):
                length, n = np.unique(counts, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(n)], ["length", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "length long, n long")
    return counted.groupBy("length").agg(F.sum("n").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, taken as a context limit, from suffix sums of the histogram.

    ``documents`` have exactly that length; ``longer`` are cut by the limit.
    ``tokens_within`` is the total if every document is truncated to the limit,
    ``tokens_lost`` what truncation drops. ``quantile`` is the share of
    documents that the limit holds whole. Between two lengths, the values
    follow from the next shorter one: ``tokens_within`` grows by ``longer`` per token.
    The window runs over one row per distinct length.
    """
    after = Window.orderBy("length").rowsBetween(1, Window.unboundedFollowing)
    every = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("length") * F.col("documents")
    summed = histogram.select(
        "length",
        "documents",
        F.coalesce(F.sum("documents").over(after), F.lit(0)).alias("longer"),
        F.coalesce(F.sum(tokens).over(after), F.lit(0)).alias("_after"),
        F.sum("documents").over(every).alias("_documents"),
        F.sum(tokens).over(every).alias("tokens"),
    )
    lost = F.col("_after") - F.col("longer") * F.col("length")
    return summed.select(
        F.col("length").alias("context_limit"),
        "documents",
        "longer",
        "tokens",
        (F.col("tokens") - lost).alias("tokens_within"),
        lost.alias("tokens_lost"),
        (1 - F.col("longer") / F.col("_documents")).alias("quantile"),
    )
