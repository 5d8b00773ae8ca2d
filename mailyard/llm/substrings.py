"""Removal of long word sequences that an earlier document already has.

A window of ``size`` words is an edge of a de Bruijn graph: it joins the node
of its first ``size - 1`` words to that of its last. Consecutive edges of a
document that share an anchor (the least hash of the short word groups within
them) compact into one path, so about one row in seventeen words leaves the
scan. Joins by anchor then tell where the graph branches:

* A path that an earlier document has too repeats as a whole.
* Where an anchor has several paths, the first document of each path is read
  again, and its edges are compared one by one.

The coordinates of repeated paths and edges come back to their documents,
where the words they cover are cut out. Edges are told apart by 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.llm.columns import put_back, set_aside
from mailyard.llm.tokens import binary_array, byte_slices, joined_bytes
from mailyard.session import materialize, run_dir

#: Words in the groups that anchors are chosen from.
GROUP = 18
#: Joined sides of at most so many bytes are sent to every executor; larger ones are shuffled.
BROADCAST_BYTES = 32 << 20
#: Documents without an id come after all others.
LAST = (1 << 63) - 1

_SLICE = 2 << 20
_BYTE, _WORD = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F  # odd, so they have inverses modulo 2 ** 64
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xA0761D6478BD642F)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(32)


class Words:
    """Positions and rolling hashes of the words of a slice of texts.

    Words are runs without ASCII white space.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = joined_bytes(texts)
        solid = ~((self.data == 32) | (self.data - np.uint8(9) < 5))
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1] | edge[1:-1]
        ends[:-1] &= ~solid[1:] | edge[1:-1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.of_text = np.searchsorted(self.starts, self.bounds)

    def hash(self) -> None:
        n = len(self.data)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[self.data] * _powers(_BYTE, n)[:-1])])
        words = (sums[self.ends] - sums[self.starts]) * _powers(pow(_BYTE, -1, 1 << 64), n)[self.starts]
        n = len(words)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(words) * _powers(_WORD, n)[:-1])])
        self.back = _powers(pow(_WORD, -1, 1 << 64), n)

    def spans(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The hash of the words from ``first`` to before ``last``."""
        return _mixed((self.sums[last] - self.sums[first]) * self.back[first] + (last - first).astype(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Every word that starts a window of ``size`` words within its text, and the window's anchor."""
        group = min(GROUP, size)
        n = len(self.starts)
        places = np.arange(max(0, n - group + 1))
        least, width = self.spans(places, places + group), 1
        target = size - group + 1
        while width < target:  # the least of twice as many groups, up to the target
            step = min(width, target - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        texts = np.repeat(self.of_text[1:], np.diff(self.of_text))
        starts = np.flatnonzero(np.arange(n) + size <= texts)
        return starts, least[starts]


def _broadcast_if_small(side: DataFrame, size: str) -> DataFrame:
    """``side`` for a join; sent to every executor if it is within the bound. ``size``: bytes of a row."""
    total = side.agg(F.sum(F.expr(size))).first()[0] or 0
    return F.broadcast(side) if total <= BROADCAST_BYTES else side


def _paths(docs: DataFrame, size: int) -> DataFrame:
    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = [batch.column(i).to_numpy() for i in (0, 1)], 0
            for part in byte_slices(batch.column(2), _SLICE):
                words = Words(part)
                words.hash()
                starts, anchors = words.windows(size)
                new = np.ones(len(starts), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1)
                begins = np.flatnonzero(new)
                first, n = starts[begins], np.diff(np.append(begins, len(starts)))
                text = np.searchsorted(words.of_text, first, "right") - 1
                path = words.spans(first, first + n + size - 1)
                columns = [keys[0][at + text], keys[1][at + text], anchors[begins].view(np.int64), path.view(np.int64)]
                columns += [(first - words.of_text[text]).astype(np.int32), n.astype(np.int32)]
                at += len(part)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "text", "anchor", "path", "word", "n"])

    return docs.mapInArrow(compact, "id long, text long, anchor long, path long, word int, n int")


def _edges(docs: DataFrame, size: int) -> DataFrame:
    """The windows of ``docs`` (``id, text, content, spans``) that begin in ``spans``."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = [batch.column(i).to_numpy() for i in (0, 1)], 0
            for part in byte_slices(batch.column(2), _SLICE):
                words = Words(part)
                words.hash()
                starts, anchors = words.windows(size)
                spans = batch.column(3).slice(at, len(part))
                wanted, of = spans.flatten(), np.repeat(np.arange(len(part)), spans.value_lengths().to_numpy())
                first = wanted.field(0).to_numpy() + words.of_text[of]
                change = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + wanted.field(1).to_numpy(), -1)
                chosen = np.cumsum(change)[starts] > 0
                starts, anchors = starts[chosen], anchors[chosen]
                text = np.searchsorted(words.of_text, starts, "right") - 1
                edge = words.spans(starts, starts + size)
                columns = [keys[0][at + text], keys[1][at + text], anchors.view(np.int64), edge.view(np.int64)]
                columns.append((starts - words.of_text[text]).astype(np.int32))
                at += len(part)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "text", "anchor", "edge", "word"])

    return docs.mapInArrow(expand, "id long, text long, anchor long, edge long, word int")


def repeated_spans(docs: DataFrame, size: int = 50) -> DataFrame:
    """``id, text, spans``: where windows begin that a document with a smaller id has too.

    ``docs`` has ``id, text`` (any number that tells apart texts of one id) and
    ``content``. ``spans`` lists the first word and the number of windows.
    Windows are judged on the input, so what is removed elsewhere still counts.
    """
    folder = run_dir(docs.sparkSession, "substrings")
    paths = materialize(_paths(docs, size), f"{folder}/paths")
    anchors = paths.groupBy("anchor").agg(
        (F.min("path") != F.max("path")).alias("branches"), F.min("id").alias("least"), F.max("id").alias("most")
    )
    shared = paths.join(anchors.where("least < most").select("anchor", "branches"), "anchor")
    shared = materialize(shared, f"{folder}/shared")
    firsts = shared.groupBy("anchor", "path").agg(F.min("id").alias("first"))
    placed = shared.join(firsts, ["anchor", "path"])
    whole = placed.where("id > first").select("id", "text", "word", "n")
    branching = placed.where("id = first and branches")
    listed = F.collect_list(F.struct("word", "n")).alias("spans")
    branching = materialize(branching.groupBy("id", "text").agg(listed), f"{folder}/branching")
    again = docs.join(_broadcast_if_small(branching, "40 + 16 * size(spans)"), ["id", "text"])
    edges = materialize(_edges(again.select("id", "text", "content", "spans"), size), f"{folder}/edges")
    firsts = edges.groupBy("anchor", "edge").agg(F.min("id").alias("first"), F.max("id").alias("most")).where("first < most")
    single = edges.join(firsts, ["anchor", "edge"]).where("id > first").select("id", "text", "word", F.lit(1).alias("n"))
    return materialize(whole.union(single).groupBy("id", "text").agg(listed), f"{folder}/spans")


def remove_repeats(docs: DataFrame, size: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words of every window of ``size`` words that a smaller ``doc_id`` has too.

    Adds ``n_words`` (before) and ``n_removed``, in place of own columns of these names. A removed word takes the white
    space after it along; all else in the text stays as it is. NULL texts stay
    NULL, with no words. Documents without an id come after all others, and
    rows with the same id do not remove each other's words.
    """
    columns = docs.columns
    docs = set_aside(docs, doc_id, text)
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST))
    content_key = F.xxhash64(F.col(text).cast("string"))
    content = F.col(text).cast("binary")
    keyed = docs.select(key.alias("id"), content_key.alias("text"), F.coalesce(content, F.lit(b"")).alias("content"))
    spans = repeated_spans(keyed, size).select(F.col("id").alias("_id"), F.col("text").alias("_key"), F.col("spans").alias("_spans"))
    own = docs.columns
    joined = docs.select(*own, key.alias("_id"), content_key.alias("_key")).join(spans, ["_id", "_key"], "left")
    place = own.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in byte_slices(batch.column(place).cast(pa.string())):
                rows = batch.slice(at, len(part))
                at += len(part)
                words, listed = Words(part), rows.column(len(own))
                wanted, of = listed.flatten(), np.repeat(np.arange(len(part)), listed.value_lengths().fill_null(0).to_numpy())
                first = wanted.field(0).to_numpy() + words.of_text[of]
                change = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + wanted.field(1).to_numpy() + size - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                after = np.minimum(np.append(words.starts[1:], len(words.data)), np.repeat(words.bounds[1:], np.diff(words.of_text)))
                change = np.zeros(len(words.data) + 1, np.int8)
                change[words.starts[gone]] += 1
                change[after[gone]] -= 1
                kept = np.cumsum(change, dtype=np.int8)[:-1] == 0
                left = binary_array(words.data[kept], np.concatenate([[0], np.cumsum(kept)])[words.bounds]).cast(pa.string())
                columns = [rows.column(i) for i in range(len(own))]
                columns[place] = pc.if_else(part.is_null(), pa.scalar(None, pa.string()), left)
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.of_text])
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(words.of_text)), pa.array(removed)], [*own, "n_words", "n_removed"])

    schema = "".join(f"`{f.name}` {'string' if f.name == text else f.dataType.simpleString()}, " for f in docs.select(*own).schema)
    found = joined.select(*own, "_spans").mapInArrow(cut, f"{schema}n_words long, n_removed long")
    return put_back(found, columns, "n_words", "n_removed")
