"""Jobs over the ``documents`` and ``pages`` tables of one folder, each ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm import decontamination, languages, packing, pages, personal_data, phrases
from mailyard.llm import sharding, simhash, substrings, token_counts, token_files, tokens, whitening
from mailyard.session import run_dir


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1024 ids."""
    return packing.pack(packing.token_pieces(documents(spark, root), tokens.tokenizer_spec("byte_bpe_50k.json")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash of three-word shingles and its group within 2 bits."""
    return simhash.near_duplicates(documents(spark, root)).drop("simhash_group", "text_key")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, then describe what the files hold."""
    path = f"{run_dir(spark, 'token_files')}/files"
    token_files.write_token_files(documents(spark, root), tokens.tokenizer_spec("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path, with_ids=False).drop("ids")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_count_limits(spark: SparkSession, root: str) -> DataFrame:
    """Totals, quantiles and truncated totals of the corpus for every context limit."""
    return token_counts.context_limits(token_counts.length_histogram(documents(spark, root), tokens.tokenizer_spec("byte_bpe_50k.json")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = languages.fit(docs.where(~held_out))
    return languages.identify(docs, model, ["doc_id", held_out.alias("held_out")]).drop("spans")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat 50 or more words of an earlier one, and what is left."""
    cut = substrings.remove_repeats(documents(spark, root).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of ``benchmark``, replaced words allowed for."""
    return decontamination.contaminated(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.extract(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"), pages.train(pages.labelled_pages()))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 16 components that vary most, each scaled to unit variance."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    model = whitening.fit(vectors)
    explained = F.array(*[F.lit(float(value / model.variance)) for value in model.values]).cast("array<double>")
    whitened = whitening.whiten(vectors, model, ["vec_id"])
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(documents(spark, root))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses, IP addresses, payment cards and phone numbers of every document, by place."""
    found = personal_data.find(documents(spark, root), ["doc_id"])
    kinds = F.transform("standard", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(number).eqNullSafe)).cast("long").alias(f"n_{kind}") for number, kind in enumerate(personal_data.KINDS)]
    spans = personal_data.written("all").alias("spans")
    return found.select("row.doc_id", *counts, F.sha2(personal_data.written("standard"), 256).alias("base_sha256"), spans)
