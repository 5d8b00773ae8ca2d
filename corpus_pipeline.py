"""From raw documents to packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return rows with
the columns of ``docs``, so stages can be left out or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm import decontamination, languages, packing, simhash, substrings, tokens
from mailyard.llm.columns import put_back, set_aside
from mailyard.session import materialize, run_dir


def in_a_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in a language that the labelled ones teach; those without a letter go.

    If no document has a language, every text with a letter stays.
    """
    model = languages.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.identify(set_aside(docs, "text"), model, ["text", "row"])
    return put_back(found.where(F.col("lang_pred") != languages.UNKNOWN), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group whose SimHashes of three-word shingles differ in 2 bits at most."""
    return simhash.without_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 50 or more words stay in the first document that has them. Documents left empty go."""
    cut = substrings.remove_repeats(set_aside(docs, "doc_id", "text")).where("n_removed < n_words or n_words = 0")
    left = put_back(cut, docs.columns)
    return left.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else left


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    rows = docs.select(F.struct("*").alias("row"), "text", F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key"))
    found = decontamination.contaminated(rows.select(F.col("key").alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("key")).distinct()
    return rows.join(found, "key", "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of the documents and its place in a training sequence of 1024 ids."""
    return packing.pack(packing.token_pieces(docs, tokens.tokenizer_spec("byte_bpe_50k.json")))


STAGES = [
    ("language", in_a_known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; each stage's rows are written to the shared folder."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
