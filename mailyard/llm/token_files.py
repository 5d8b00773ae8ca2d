"""Token ids in files: frequent ids take one byte, and decoding is a table lookup.

Ids are replaced by their rank in the corpus, most frequent first, and each
rank is written in as many whole bytes as it needs. The byte counts stand
apart, two bits each, in control bytes of four (the layout known as Stream
VByte), so numpy finds all positions from one table. A file is a Parquet
table with one row per document in ascending ``doc_id`` order: any store and
any Spark job can read it, and a lost task is written again as a whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.llm.tokens import binary_array, byte_slices, encoder, joined_bytes, vocabulary_size
from mailyard.session import materialize, run_dir

#: Bytes of each of the four values that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of 32-bit values. The last group is filled up with zeros."""
    values = np.concatenate([values, np.zeros(-len(values) % 4, np.uint32)]).astype("<u4")
    size = (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    control = (size.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control, values.view(np.uint8).reshape(-1, 4)[np.arange(4, dtype=np.uint8) <= size[:, None]]


def unpack_values(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The values of any number of joined streams, with the zeros that fill each up."""
    size = LENGTHS[control].ravel()
    at = np.cumsum(size, dtype=np.int64) - size
    data = np.concatenate([data, np.zeros(3, np.uint8)])
    value = data[at].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(size > byte)
        value[longer] |= data[at[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return value


def write_token_files(docs: DataFrame, spec: str, path: str, end_id: int = 2) -> DataFrame:
    """Write the ids of every text below ``path``; return the table that decodes them.

    ``path`` gets two folders: ``documents`` (``part, doc_id, n_tokens, control, data``)
    and ``ranks`` (``rank, id``). NULL and empty texts hold the end id alone;
    rows without ``doc_id`` come first.
    """
    size = max(vocabulary_size(spec), end_id + 1)
    narrow = "<u2" if size <= 1 << 16 else "<u4"  # of the ids on their way
    end = np.array([end_id], narrow)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(spec)
        for batch in batches:
            at = 0
            for counts, ids in coder.encode(batch.column(1)):
                texts = np.split(ids.astype(narrow), np.cumsum(counts)[:-1])
                rows = pa.array([np.append(text, end).tobytes() for text in texts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(rows)), rows], ["doc_id", "ids"])
                at += len(rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for part in byte_slices(batch.column(0), 1 << 20):
                total += np.bincount(joined_bytes(part)[0].view(narrow), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["id", "n"])

    spark = docs.sparkSession
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary")
    plain.write.option("compression", "zstd").parquet(ids_path := f"{run_dir(spark, 'token_files')}/ids")
    plain = spark.read.parquet(ids_path)
    counts = plain.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per id of the vocabulary file, however large the corpus.
    ranked = [row.id for row in counts.orderBy(F.desc("n"), "id").collect()]
    rank_of = np.zeros(size, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in byte_slices(batch.column(1)):
                ids, ends = joined_bytes(part)
                ids, ends = ids.view(narrow), ends // end.itemsize
                n = np.diff(ends)
                filled = np.concatenate([[0], np.cumsum(n + -n % 4)])  # every document ends with a whole group
                ranks = np.zeros(filled[-1], np.uint32)
                ranks[np.arange(len(ids)) + np.repeat(filled[:-1] - ends[:-1], n)] = rank_of[ids]
                control, data = pack_values(ranks)
                sizes = np.concatenate([[0], np.cumsum(LENGTHS[control].sum(axis=1, dtype=np.int64))])
                control, data = binary_array(control, filled // 4), binary_array(data, sizes[filled // 4])
                n = pa.array(n)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(n)), n, control, data], ["doc_id", "n_tokens", "control", "data"])
                at += len(n)

    short = plain.mapInArrow(shorten, "doc_id long, n_tokens long, control binary, data binary")
    order = ["doc_id", "n_tokens", "data"]
    sorted_ = short.repartitionByRange("doc_id").sortWithinPartitions(*order)
    sorted_.select(F.spark_partition_id().alias("part"), "*").write.parquet(f"{path}/documents")
    return materialize(spark.createDataFrame(list(enumerate(ranked)), "rank int, id int").coalesce(1), f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Per document, from the files: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit,
    NULL unless asked for.
    """
    ranks = spark.read.parquet(f"{path}/ranks").collect()
    id_of = np.zeros(max(1, len(ranks)), "<u4")
    for row in ranks:
        id_of[row["rank"]] = row["id"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data in byte_slices(batch.column("data")):
                part = batch.slice(at, len(data))
                at += len(data)
                ids = id_of[unpack_values(joined_bytes(part.column("control"))[0], joined_bytes(data)[0])]
                n = part.column("n_tokens").to_numpy()
                starts = np.cumsum(n + -n % 4) - (n + -n % 4)
                texts = [ids[a : a + k] for a, k in zip(starts, n, strict=True)]
                own = [part.column(c) for c in ("part", "doc_id", "n_tokens")]
                crc = pa.array(map(zlib.crc32, texts), pa.int64())
                yield pa.RecordBatch.from_arrays([*own, crc, pa.array([x.tobytes() if with_ids else None for x in texts], pa.binary())], ["part", "doc_id", "n_tokens", "ids_crc32", "ids"])

    files = spark.read.parquet(f"{path}/documents")
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    bases = sizes.select("part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_base"))
    earlier = Window.partitionBy("part").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    decoded = files.mapInArrow(decode, "part int, doc_id long, n_tokens long, ids_crc32 long, ids binary")
    start = (F.col("_base") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).alias("start")
    return decoded.join(F.broadcast(bases), "part").select("doc_id", start, "n_tokens", "ids_crc32", "ids")
