"""One-pass estimates with mergeable sketches.

Each estimate is a partial aggregate per task (HyperLogLog++, a
frequent-items sketch, a quantile summary) merged once, so memory per task
is bounded by the sketch size, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 0.5% keeps a 2% bound at four sigma.
DISTINCT_RSD = 0.005


# Per-sender sketches start small and grow to 2 ** 14 registers, an error of under 1%.
SENDER_SKETCH = 14


def approx_distinct_addresses(landing: DataFrame) -> DataFrame:
    """Estimated distinct addresses, and distinct internal ones."""
    return landing.agg(
        F.approx_count_distinct("email_address", DISTINCT_RSD).cast("double").alias("estimated_addresses"),
        F.approx_count_distinct(F.when(F.col("is_employee"), F.col("email_address")), DISTINCT_RSD)
        .cast("double")
        .alias("estimated_internal"),
    )


def approx_distinct_correspondents(edges: DataFrame) -> DataFrame:
    """Per sender, estimated distinct recipients, in one pass over the edges."""
    return (
        edges.where(F.col("sender").isNotNull())
        .groupBy("sender")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("recipient", SENDER_SKETCH)).cast("double").alias("estimated_recipients"))
    )


# Items tracked by the frequent-items sketch; its count error is at most
# about n / TRACKED, far inside the 0.1% allowed.
TRACKED = 10_000


def approx_top_senders(emails: DataFrame, share: float = 0.01) -> DataFrame:
    """Senders with at least ``share`` of all messages, with estimated counts.

    A frequent-items sketch per task, merged once. Candidates are cut at
    three quarters of ``share``, halfway between the share that must be
    reported and half of it, which must not be.
    """
    k = int(2 / share)
    stats = emails.where(F.col("sender").isNotNull()).agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k(sender, {k}, {TRACKED})").alias("top"),
    )
    return (
        stats.select("n", F.explode("top").alias("t"))
        .select(F.col("t.item").alias("sender"), F.col("t.count").cast("double").alias("estimated_messages"), "n")
        .where(F.col("estimated_messages") >= F.col("n") * (share * 0.75))
        .select("sender", "estimated_messages")
    )


QUANTILES = [0.5, 0.9, 0.99]


def approx_message_size_quantiles(files: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of file size, rank error 1/accuracy."""
    q = F.percentile_approx("length", QUANTILES, accuracy)
    return files.agg(q.alias("v")).select(
        F.posexplode("v").alias("i", "size_bytes")
    ).select(
        F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("quantile"),
        F.col("size_bytes").cast("long"),
    )
