"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most ``2 * n`` bits meet in the middle:
some value is within ``n`` bits of both. So every distinct fingerprint emits
all values within half the radius, the values are shuffled, and fingerprints
that share one are checked and linked. No pair is missed, and equal
fingerprints, however many, enter once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.llm.components import components
from mailyard.llm.tokens import byte_slices
from mailyard.session import materialize, run_dir

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, words: int = 3) -> int:
    """64-bit SimHash of the shingles of ``words`` words; a bit is set if over half the hashes have it.

    Words are runs without ASCII white space, with A-Z lower-cased. A text with
    fewer words is one shingle, and without any the fingerprint is 0.
    """
    from xxhash import xxh64_intdigest

    found = text.translate(_LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words, len(found)) - 1
    spans = zip(starts[: len(ends) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
    set_ = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_ += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(set_ * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id, text_key, simhash`` for every row; NULL texts count as empty.

    ``simhash`` is the 64 bits as a signed number, ``text_key`` a hash that
    tells apart the texts of repeated ids.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in byte_slices(batch.column(2)):
                values = np.array([fingerprint(t or b"", words) for t in part.to_pylist()], np.uint64)
                own = [batch.column(i).slice(at, len(part)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(values.view(np.int64))], ["doc_id", "text_key", "simhash"])
                at += len(part)

    keyed = docs.select(F.col("doc_id").cast("long"), _text_key().alias("text_key"), F.col("text").cast("binary"))
    return keyed.mapInArrow(hashed, "doc_id long, text_key long, simhash long")


def _text_key() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Chains ``a, b`` of fingerprints (column ``simhash``) that connect all within ``radius`` bits.

    ``radius`` must be even. Neighbours in a chain share a value within half
    the radius, so they are within the radius of each other.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    flips = [sum(1 << bit for bit in bits) for n in range(radius // 2 + 1) for bits in combinations(range(64), n)]
    ball = F.array(*[F.lit(x - (x >> 63 << 64)) for x in flips])
    variants = distinct.select("simhash", F.explode(ball).alias("flip")).select(
        "simhash", F.col("simhash").bitwiseXOR(F.col("flip")).alias("variant")
    )
    before = F.lag("simhash").over(Window.partitionBy("variant").orderBy("simhash"))
    met = variants.select(F.col("simhash").alias("a"), before.alias("b")).where("b is not null").distinct()
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, text_key, fingerprint, component_id, simhash_group`` for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the least
    ``doc_id`` reachable over links of at most ``radius`` bits, NULL if no
    document there has an id. ``simhash_group`` is a fingerprint that names the
    component and is never NULL.
    """
    stored = materialize(fingerprints(docs, words), f"{run_dir(docs.sparkSession, 'simhash')}/fingerprints")
    distinct = stored.groupBy("simhash").agg(F.min("doc_id").alias("first"))
    roots = components(links(distinct.select("simhash"), radius)).withColumnRenamed("node", "simhash")
    grouped = distinct.join(roots, "simhash", "left").withColumn("simhash_group", F.coalesce("root", "simhash"))
    least = grouped.groupBy("simhash_group").agg(F.min("first").alias("component_id"))
    named = grouped.select("simhash", "simhash_group").join(least, "simhash_group")
    return stored.join(named, "simhash").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id", "simhash_group"
    )


def without_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the least ``doc_id``.

    Of a group without ids, and of rows with the same id, one row stays.
    """
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")
    kept = near_duplicates(docs, words, radius).groupBy("simhash_group").agg(F.min(place).alias("_kept")).select("_kept")
    own = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key"))
    rows = docs.select(F.struct("*").alias("row"), own.alias("_kept"))
    return rows.join(kept, "_kept", "left_semi").dropDuplicates(["_kept"]).select("row.*")
