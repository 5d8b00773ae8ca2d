"""A word index over messages, and keyword searches in it ranked by BM25."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.operators.common import side_by_side
from mailyard.operators.terms import body_terms, term_uses


def write_index(messages: DataFrame, path: str) -> None:
    """Index ``message_id, source_folder, subject, body`` rows, one per message, below ``path``.

    ``postings`` has a row per word and message, sorted by word, so that a
    search reads only the row groups with its words; a word that most
    messages use spreads over many files.
    """
    terms = F.concat(body_terms(F.col("subject")), body_terms(F.col("body")))
    documents = messages.where("message_id is not null").select("message_id", "source_folder", "subject", terms.alias("terms"))
    documents.select("message_id", "source_folder", "subject", F.size("terms").alias("length")).write.parquet(f"{path}/documents")
    (
        term_uses(documents.select("message_id", F.size("terms").alias("length"), "terms"))
        .select("term", "message_id", "length", "uses")
        .repartitionByRange("term", "message_id")
        .sortWithinPartitions("term", "message_id")
        .write.parquet(f"{path}/postings")
    )


def search(spark: SparkSession, path: str, query: str, k: int = 100) -> DataFrame:
    """The ``k`` messages of an index that best match the words of ``query``; equal scores by ``message_id``."""
    words = F.array_distinct(body_terms(F.lit(query)))
    terms = spark.range(1).select(F.explode(words).alias("term"))
    documents = spark.read.parquet(f"{path}/documents")
    wanted = [row.term for row in terms.collect()]
    hits = spark.read.parquet(f"{path}/postings").where(F.col("term").isin(wanted))
    found_in = hits.groupBy("term").agg(F.count("*").alias("n"))
    corpus = documents.agg(F.count("*").alias("total"), F.avg("length").alias("mean_length"))
    rarity = F.log(1 + (F.col("total") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damped = F.col("uses") + 1.2 * (0.25 + 0.75 * F.col("length") / F.col("mean_length"))
    best = (
        side_by_side(hits.join(F.broadcast(found_in), "term"), corpus)
        .groupBy("message_id")
        .agg(F.sum(rarity * F.col("uses") * 2.2 / damped).alias("score"))
        .orderBy(F.round("score", 6).desc(), "message_id")
        .limit(k)
    )
    return documents.join(F.broadcast(best), "message_id").select("message_id", "source_folder", "subject", "score").orderBy(
        F.round("score", 6).desc(), "message_id"
    )
