"""Best-fit packing of documents into training sequences of fixed capacity.

How many pieces of each length there are decides the packing, so the plan is
made from a histogram with at most ``capacity`` entries, whatever the size of
the corpus. Dominance reduction (Martello and Toth) fixes sets that no better
packing can do without, best fit places the rest, and Spark then deals the
pieces of each length into the planned places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.llm.columns import put_back, set_aside
from mailyard.llm.ranking import number_within
from mailyard.llm.tokens import encoder
from mailyard.session import materialize, run_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Place(NamedTuple):
    """Places for the pieces of one length numbered ``first`` to ``last`` (exclusive)."""

    length: int
    first: int
    last: int
    each: int  # pieces side by side in one sequence
    sequence: int
    offset: int


def token_pieces(docs: DataFrame, spec: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece of every document: its ids, end id included, cut to ``capacity``.

    Only documents with more ids are cut; the first piece takes the remainder.
    NULL and empty texts give one piece that holds the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(spec)
        for batch in batches:
            doc_ids, at = batch.column(0), 0
            for counts, ids in coder.encode(batch.column(1)):
                ends = np.cumsum(counts)
                whole = [np.append(ids[b - n : b], np.uint32(end_id)) for n, b in zip(counts, ends, strict=True)]
                rows = []
                for i, doc in enumerate(whole):
                    head = len(doc) % capacity or capacity
                    bounds = [0, *range(head, len(doc) + 1, capacity)]
                    rows += [(at + i, k, a, b - a, zlib.crc32(doc[a:b])) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                of, piece, start, length, crc = zip(*rows, strict=True)
                at += len(counts)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(of)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``; as few sequences as the plan finds.

    Rows whose length is NULL, under 1 or over ``capacity`` fit nowhere and get
    NULL in both columns. ``pieces`` is written to the shared folder first,
    because it is read twice.
    """
    names = pieces.columns
    pieces = materialize(set_aside(pieces, "length"), f"{run_dir(pieces.sparkSession, 'packing')}/pieces")
    fits = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    lengths = {r.length: r.n for r in pieces.where(fits).groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = plan_places(lengths, capacity)
    keys = np.array([(p.length << 44) + p.first for p in places], np.int64)
    table = np.array(places, np.int64).reshape(-1, len(Place._fields))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).cast(pa.int64()).to_numpy() for c in ("length", "_rank"))
            row = table[np.searchsorted(keys, (length << 44) + rank, "right") - 1].T
            nth = rank - row[1]
            found = [pa.array(row[4] + nth // row[3]), pa.array(row[5] + nth % row[3] * row[0])]
            yield pa.RecordBatch.from_arrays([batch.column("length"), batch.column("row"), *found], ["length", "row", "sequence_id", "offset"])

    ranked = number_within(pieces.where(fits), "length", ["row"], "_rank").select("length", "row", "_rank")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    placed = ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
    return put_back(placed.unionByName(pieces.where(~fits), allowMissingColumns=True), names, "sequence_id", "offset")


def plan_places(lengths: dict[int, int], capacity: int) -> list[Place]:
    """Places for all pieces, sorted by length and number. ``lengths``: pieces of each length."""
    left = {n: count for n, count in lengths.items() if count}
    places, taken, sequence = [], dict.fromkeys(left, 0), 0
    for content, times in [*_dominating(left, capacity), *_best_fit(left, capacity)]:
        offset = 0
        for length, each in content:
            first = taken[length]
            taken[length] = last = first + each * times
            places.append(Place(length, first, last, each, sequence, offset))
            offset += each * length
        sequence += times
    return sorted(places)


Sequences = tuple[tuple[tuple[int, int], ...], int]  # ((length, pieces of it), ...), how many alike


def _dominating(left: dict[int, int], capacity: int) -> list[Sequences]:
    """Fix sets that dominate every other set with their longest piece, and take them out of ``left``.

    A set dominates another if the other's pieces fit into the places of its
    own; swapping them then never costs a sequence. With ``a`` the longest
    piece that fits beside a piece, that holds
    for the piece alone if nothing fits;
    for ``a`` if it fills the sequence, or no two pieces fit, or no two pieces are longer together;
    for ``a`` and the longest ``b`` after it, if no three fit and no pair has a longer second piece.
    """
    fixed, present = [], sorted(left)

    def longest(room: int, used: tuple[int, ...]) -> int:
        """The longest piece of at most ``room`` that is left besides ``used``; 0 if none."""
        i = bisect_right(present, room)
        while i and left[present[i - 1]] <= used.count(present[i - 1]):
            i -= 1
        return present[i - 1] if i else 0

    def shortest(n: int, used: int) -> int:
        """The sum of the ``n`` shortest pieces left besides one of ``used``; large if there are fewer."""
        total = 0
        for length in present:
            take = min(n, left[length] - (length == used))
            total, n = total + take * length, n - take
            if not n:
                return total
        return capacity + 1

    for length in sorted(left, reverse=True):
        while left.get(length):
            room = capacity - length
            a = longest(room, (length,))
            if not a:
                chosen = (length,)
            elif a == room or shortest(2, length) > room:
                chosen = (length, a)
            elif shortest(3, length) > room:
                second = longest(room // 2, (length,))
                b = longest(room - a, (length, a))
                pairs = (x + longest(min(x, room - x), (length, x)) for x in present if x <= room and x < a)
                if b and second <= b:
                    chosen = (length, a, b)
                elif not b and max(pairs, default=0) <= a:
                    chosen = (length, a)
                else:
                    break
            else:
                break
            alike = {n: chosen.count(n) for n in chosen}
            # Taking pieces away only leaves fewer rivals, so the set dominates as long as it can be formed.
            times = min(left[n] // k for n, k in alike.items())
            fixed.append((tuple(alike.items()), times))
            for n, k in alike.items():
                left[n] -= k * times
                if not left[n]:
                    del left[n]
                    present.remove(n)
    return fixed


def _best_fit(left: dict[int, int], capacity: int) -> list[Sequences]:
    """Longest first, every piece into the open sequence with the least room that holds it."""
    rooms: list[int] = []  # the rooms that open sequences have, sorted
    open_: dict[int, list[Sequences]] = {}
    full: list[Sequences] = []

    def keep(content: tuple[tuple[int, int], ...], times: int, room: int) -> None:
        if not room:
            full.append((content, times))
        elif times:
            if room not in open_:
                insort(rooms, room)
            open_.setdefault(room, []).append((content, times))

    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            i = bisect_left(rooms, length)
            if i < len(rooms):
                room = rooms[i]
                content, times = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[i]
            else:
                room, content, times = capacity, (), count
            each = min(room // length, count)
            used = min(times, count // each)
            keep(content, times - used if content else 0, room)
            keep((*content, (length, each)), used, room - each * length)
            count -= each * used
    return full + [group for groups in open_.values() for group in groups]
