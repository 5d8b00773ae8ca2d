"""Collocations: phrases whose words occur together far more often than apart.

Prefix sums of a polynomial over word hashes give the fingerprint of every run
of words at once. Fingerprints are counted first, as plain numbers. Most are
rare, so they travel packed, many to a row, and only frequent ones become rows
of their own. A longer run is counted only if each pair of neighbours in it is frequent, since it
cannot be more frequent than they are. In a last pass over the texts, every
occurrence of a frequent fingerprint is compared, word by word, with the
occurrence that stands for it, and only then written out as a phrase. So counts
are those of the texts, whatever fingerprints collide.

Frequent fingerprints are sent to the tasks as one bit each, in a table of at
most ``MOST_BITS``. If more phrases are frequent than it can tell apart, rare
phrases are carried along and dropped after the count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.llm.tokens import binary_array, byte_slices, joined_bytes
from mailyard.session import materialize, run_dir

MOST_BITS = 1 << 28
#: Fingerprints that agree in so many first bits are counted together.
FIRST_BITS = 10
#: The phrases of a language are dealt over this many parts before the best of all are sorted.
PARTS = 64
UNKNOWN = "und"

_BLANKS, _BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_KIND = np.array([1 if c in _BLANKS else 2 if c in _BREAKS else 0 for c in range(256)], np.uint8)
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)

#: Base of the polynomial, odd so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15


class _Words(NamedTuple):
    """The words of a slice of texts, in order."""

    distinct: pa.Array
    index: np.ndarray  # each word's place in ``distinct``
    piece: np.ndarray  # number of the piece of text that a word is in
    text: np.ndarray  # number of the text


def _words(texts: pa.Array) -> _Words:
    raw, ends = joined_bytes(texts)
    kind = _KIND[raw]
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = kind == 0
    edge = np.zeros(len(raw) + 1, bool)
    edge[ends] = True
    before = np.concatenate([[False], inside[:-1]])
    starts, stops = np.flatnonzero(inside & (~before | edge)), np.flatnonzero(before & (~inside | edge))
    bounds = np.concatenate([[0], np.cumsum(stops - starts)])
    coded = binary_array(_LOWER[raw[inside[:-1]]], bounds).dictionary_encode()
    text = np.searchsorted(ends, starts, "right") - 1
    return _Words(coded.dictionary, coded.indices.to_numpy(), np.searchsorted(np.flatnonzero(kind == 2), starts) + text, text)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        numbers = (numbers ^ numbers >> np.uint64(shift)) * np.uint64(factor)
    return numbers ^ numbers >> np.uint64(31)


def _fingerprints(words: _Words, langs: np.ndarray, most: int) -> list[np.ndarray]:
    """For 1 to ``most`` words: the fingerprint of the run that begins at each word. Runs may leave their piece."""
    from xxhash import xxh3_64_intdigest

    hashes = np.fromiter(map(xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64, len(words.distinct))[words.index]
    count = len(hashes)
    powers = np.cumprod(np.full(count, _BASE, np.uint64), dtype=np.uint64)
    inverse = np.cumprod(np.full(count, pow(_BASE, -1, 1 << 64), np.uint64), dtype=np.uint64)
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
    own = langs[words.text]
    return [
        _mixed((prefix[size:] - prefix[:-size]) * inverse[: max(0, count - size + 1)] + own[: max(0, count - size + 1)] * np.uint64(2 * size + 1))
        for size in range(1, most + 1)
    ]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, np.ndarray, pa.Array]]:
    """Words of each slice of the texts, with a hash of every text's language, and the languages."""
    from xxhash import xxh3_64_intdigest

    for batch in batches:
        at = 0
        for part in byte_slices(batch.column(1)):
            langs = batch.column(0).slice(at, len(part))
            at += len(part)
            hashes = {lang: xxh3_64_intdigest(lang, 1) for lang in langs.unique().to_pylist()}
            yield _words(part), np.fromiter(map(hashes.get, langs.to_pylist()), np.uint64, len(langs)), langs


def _marked(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    slot = fingerprints & np.uint64(len(bits) * 64 - 1)
    return bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1


def _packed(fingerprints: np.ndarray) -> pa.RecordBatch:
    """``first, fingerprints, counts``: each fingerprint once, in one row with all that have the same first bits."""
    found, n = np.unique(fingerprints, return_counts=True)
    rest = np.uint64(64 - FIRST_BITS)
    bounds = np.unique(np.append(np.searchsorted(found, np.arange(1 << FIRST_BITS, dtype=np.uint64) << rest), len(found)))
    first = (found[bounds[:-1]] >> rest).astype(np.int32)
    values = binary_array(found.view(np.uint8), bounds * 8), binary_array(n.astype(np.uint32).view(np.uint8), bounds * 4)
    return pa.RecordBatch.from_arrays([pa.array(first), *values], ["first", "fingerprints", "counts"])


def _counted(texts: DataFrame, sizes: range, least: int, pairs: Broadcast | None = None) -> DataFrame:
    """``fingerprint, n`` of all runs of ``sizes`` words found ``least`` times or more, if given only those whose neighbours all are ``pairs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, langs, _ in _slices(batches):
            runs = _fingerprints(words, langs, max(sizes))
            frequent = _marked(pairs.value, runs[1]) if pairs else None
            for size in sizes:
                run = runs[size - 1]
                whole = words.piece[size - 1 :] == words.piece[: len(run)]
                if pairs:
                    whole = whole & reduce(np.logical_and, [frequent[i : i + len(run)] for i in range(size - 1)])
                yield _packed(run[whole])

    def add(rows: pa.Table) -> pa.Table:
        found = np.frombuffer(b"".join(rows["fingerprints"].to_pylist()), np.uint64)
        order = np.argsort(found)
        found, n = found[order], np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint32)[order]
        starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        total = np.add.reduceat(n, starts, dtype=np.int64)
        often = total >= least
        return pa.table({"fingerprint": found[starts][often].view(np.int64), "n": total[often]})

    packed = texts.mapInArrow(count, "first int, fingerprints binary, counts binary")
    return packed.groupBy("first").applyInArrow(add, "fingerprint long, n long")


def _bits(frequent: DataFrame) -> np.ndarray:
    """One bit for every frequent fingerprint, in a table of bounded size."""
    size = min(MOST_BITS, max(1 << 16, 1 << (16 * frequent.count()).bit_length()))
    slot = F.col("fingerprint").bitwiseAND(F.lit(size - 1))
    marks = frequent.select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, cast(fingerprint & 63 as int))").alias("bit"))
    found = marks.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def phrase_counts(texts: DataFrame, most_words: int, least: int) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases of up to ``most_words`` words found ``least`` times or more.

    ``texts`` has ``lang`` and ``text``. The row with an empty phrase of no
    words counts all words of its language.
    """
    spark, path = texts.sparkSession, run_dir(texts.sparkSession, "phrases")
    short = materialize(_counted(texts, range(1, 3), least), f"{path}/short")
    pairs = spark.sparkContext.broadcast(_bits(short))
    frequent = short
    if most_words > 2:
        long = _counted(texts, range(3, most_words + 1), least, pairs)
        frequent = short.unionByName(materialize(long, f"{path}/long"))
    known = spark.sparkContext.broadcast(_bits(frequent))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "words", "n"]
        for words, langs, lang_of in _slices(batches):
            totals = np.bincount(words.text, minlength=len(langs))
            none = pa.array([""] * len(langs)), pa.array(np.zeros(len(langs), np.int32))
            yield pa.RecordBatch.from_arrays([lang_of, *none, pa.array(totals)], names)
            for size, run in enumerate(_fingerprints(words, langs, most_words), 1):
                left = np.flatnonzero((words.piece[size - 1 :] == words.piece[: len(run)]) & _marked(known.value, run))
                while len(left):
                    _, first, group = np.unique(run[left], return_index=True, return_inverse=True)
                    first = left[first]
                    same = langs[words.text[left]] == langs[words.text[first]][group]
                    for i in range(size):
                        same &= words.index[left + i] == words.index[first + i][group]
                    parts = [words.distinct.take(pa.array(words.index[first + i])) for i in range(size)]
                    phrase = pc.binary_join_element_wise(*parts, b" ").cast(pa.string()) if size > 1 else parts[0].cast(pa.string())
                    n = np.bincount(group[same], minlength=len(first))
                    lang = lang_of.take(pa.array(words.text[first]))
                    yield pa.RecordBatch.from_arrays([lang, phrase, pa.array(np.full(len(first), size, np.int32)), pa.array(n)], names)
                    left = left[~same]  # other words with the same fingerprint

    written = texts.mapInArrow(write, "lang string, phrase string, words int, n long")
    counts = written.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return materialize(counts.where((F.col("n") >= least) | (F.col("words") == 0)), f"{path}/phrases")


def _run(words: str, start: str, size: str) -> str:
    return f"array_join(slice({words}, {start}, {size}), ' ')"


def score() -> Column:
    """Occurrences of a phrase against those of its parts, from columns ``a``, ``l`` and ``r``; exact whatever their size."""
    return F.expr("cast(a as decimal(19)) * 2000000 div (cast(l as decimal(19)) + r)").alias("score")


def collocations(docs: DataFrame, most_words: int = 4, least: int = 30, contained: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``most_words`` words in each language.

    Texts are split at punctuation and line ends, and A-Z is lower-cased. A
    phrase found ``a`` times scores 2,000,000 a / (l + r), rounded down, where
    its two parts are found ``l`` and ``r`` times; the cut with the lowest score
    counts. Phrases with ``contained`` percent or more of their occurrences
    inside one longer phrase are left out. Rows come with ``rank`` (from 1),
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    NULL texts have no words, and texts without a language count as ``und``.
    Repeated rows count each time.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang")
    counts = phrase_counts(docs.select(lang, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")), most_words, least)
    phrases = counts.where("words > 0")
    candidates = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    part = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("found"))
    cuts = (
        candidates.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
        .select("lang", "phrase", "a", "k", F.expr(_run("w", "1", "k")).alias("first"), F.expr(_run("w", "k + 1", "words - k")).alias("rest"))
        .join(part.withColumnsRenamed({"part": "first", "found": "l"}), ["lang", "first"])
        .join(part.withColumnsRenamed({"part": "rest", "found": "r"}), ["lang", "rest"])
        .withColumn("score", score())
    )
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = (
        candidates.where("words > 2")
        .withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
        .withColumn("start", F.explode(F.expr("sequence(1, words - size + 1)")))
        .groupBy("lang", F.expr(_run("w", "start", "size")).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    covered = F.expr(f"coalesce(cast(longer as decimal(19)) * 100 >= cast(a as decimal(19)) * {int(contained)}, false)")
    order = F.desc("cut.score"), F.desc("a"), "phrase"
    best_of_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    return (
        scored.join(inner, ["lang", "phrase"], "left")
        .where(~covered)
        .withColumn("rank", F.row_number().over(best_of_part))
        .where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("rank") <= top)
        .join(counts.where("words = 0").select("lang", "n"), "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
