"""Shards of nearly equal size that keep equal texts together.

Best-fit decreasing: groups of equal texts, largest first, enter the shard
with the least room that still holds them. Only groups large enough to matter
are placed one by one. All others are first put into parcels by their hash, each
a small part of a shard, so the plan grows with the shards and not with the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.llm.columns import put_back, set_aside
from mailyard.llm.ranking import number_within
from mailyard.session import materialize, run_dir

#: Parcels of a plan at least, and for each shard. The plan has as many large groups at most.
PARCELS, PARCELS_PER_SHARD = 4096, 32


class Rooms:
    """Shards by remaining room, in a balanced search tree (a treap)."""

    def __init__(self):
        self.root = None
        self.seed = 1

    def _split(self, node, key):
        """Nodes below ``key``, and the others."""
        if node is None:
            return None, None
        entry, weight, left, right = node
        if entry < key:
            low, high = self._split(right, key)
            return (entry, weight, left, low), high
        low, high = self._split(left, key)
        return low, (entry, weight, high, right)

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return (*low[:3], self._merge(low[3], high))
        return (*high[:2], self._merge(low, high[2]), high[3])

    def add(self, room: int, shard: int) -> None:
        self.seed = self.seed * 6364136223846793005 + 1442695040888963407 & (1 << 64) - 1
        low, high = self._split(self.root, (room, shard))
        self.root = self._merge(self._merge(low, ((room, shard), self.seed >> 16, None, None)), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, shard) with the least room of at least ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            return None
        node = high
        while node[2] is not None:
            node = node[2]
        _, rest = self._split(high, (node[0][0], node[0][1] + 1))
        self.root = self._merge(low, rest)
        return node[0]


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """The shard of each item, and how many shards of ``capacity`` that takes. Larger items get one each."""
    rooms, shards, used = Rooms(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, shard = rooms.take(sizes[i]) or (max(capacity, sizes[i]), used)
        used = max(used, shard + 1)
        shards[i] = shard
        rooms.add(room - sizes[i], shard)
    return shards, used


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """About the least capacity at which best fit needs no more than ``shards`` shards."""
    low = max([-(-sum(sizes) // shards), *sizes], default=1)
    high = low + max(sizes, default=0)
    while best_fit_decreasing(sizes, high)[1] > shards:
        high *= 2
    while high - low > max(1, low // 100_000):
        middle = (low + high) // 2
        low, high = (low, middle) if best_fit_decreasing(sizes, middle)[1] <= shards else (middle + 1, high)
    return high


def shard(rows: DataFrame, group: str, size: str, shards: int | None = None, capacity: int | None = None, parcels: int = PARCELS) -> DataFrame:
    """Add ``shard`` to ``rows``; rows that agree in ``group`` stay together.

    Give ``capacity`` for as few shards of that size as best fit finds, or
    ``shards`` for that many of nearly equal size. NULL is a group like any
    other. With fewer rows than shards, some shards stay empty. ``rows`` is
    read three times, so pass something narrow that is stored.
    """
    columns = rows.columns
    rows = set_aside(rows, *dict.fromkeys([group, size])).withColumn("_group", F.sha2(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")), 256))
    groups = rows.groupBy("_group").agg(F.sum(size).alias("_size"))
    total = groups.agg(F.sum("_size")).first()[0] or 0
    parcels = max(parcels, PARCELS_PER_SHARD * (shards or -(-total // capacity)))
    large = F.col("_size") >= max(1, -(-total // parcels))
    parcel = F.pmod(F.xxhash64("_group"), F.lit(parcels)).cast("string")
    items = (
        groups.select(F.when(large, F.col("_group")).otherwise(parcel).alias("_item"), "_size")
        .groupBy("_item")
        .agg(F.sum("_size").alias("_size"))
        .orderBy("_item")
        .collect()
    )  # at most 2 * parcels rows: groups of at least total / parcels, and parcels
    sizes = [r._size for r in items]
    placed, _ = best_fit_decreasing(sizes, capacity or smallest_capacity(sizes, shards))
    plan = rows.sparkSession.createDataFrame([(r._item, s) for r, s in zip(items, placed, strict=True)], "_item string, shard int")
    own, parcelled = F.broadcast(plan.withColumnRenamed("shard", "_own")), F.broadcast(plan.withColumnRenamed("shard", "_parcel"))
    dealt = (
        rows.join(own.withColumnRenamed("_item", "_group"), "_group", "left")
        .withColumn("_item", parcel)
        .join(parcelled, "_item", "left")
        .withColumn("shard", F.coalesce("_own", "_parcel"))
    )
    return put_back(dealt, columns, "shard")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal documents into shards of nearly equal bytes: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length plus 1 for its end; NULL counts as
    empty. ``slot`` numbers the documents of a shard from 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("content"),
    )
    stored = materialize(narrow, f"{run_dir(docs.sparkSession, 'sharding')}/documents")
    dealt = shard(stored, "content", "size", shards=shards).drop("content")
    return number_within(dealt, "shard", ["doc_id", "size", "text_crc32"], "slot")
