"""Benchmark passages in training documents, found even if words were replaced.

A spaced seed is a fixed mask over neighbouring words: words under a 1 are
hashed together, words under a 0 are ignored. Documents and benchmark items
that agree under a mask meet in a join, whatever stands at the ignored places.
Around every such hit the words of both are then laid side by side, and only
long overlaps in which most words agree are reported. Everything runs as
built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.session import materialize, run_dir

#: Words of an overlap, and the share of them that must agree.
OVERLAP, AGREE = 13, 0.75
#: Between them, the masks hit every overlap of 13 words in which any three were replaced.
MASKS = ("11101011", "1100100111", "111111", "1011000111", "1110001011", "11100101001")
#: The same for whole items of 7 to 12 words in which a quarter was replaced.
SHORT_MASKS = ("10111", "111001", "1001011")
#: Items with fewer words than these masks must be found word for word; those with fewer than ``LEAST`` are no passage.
LEAST = 3
#: Items and hits are sent to every executor up to this many rows, and shuffled beyond. Seeds are narrower.
BROADCAST_ROWS, BROADCAST_SEEDS = 500_000, 1_500_000


def _words(text: str) -> Column:
    """Lower-case words of letters and digits; none for NULL."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(plain, " "), lambda word: word != "")


def _seeds(texts: DataFrame, key: str, masks: tuple[str, ...]) -> DataFrame:
    """``key, seed, at``: the hash under every mask at every word from which it fits. ``texts`` has ``key, words``."""
    hashed = texts.select(key, F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    # One row per word before hashing: the masks then run as compiled code, not as functions over arrays.
    places = hashed.select(key, "hashes", F.explode(F.sequence(F.lit(0), F.greatest(F.size("hashes"), F.lit(1)) - 1)).alias("at"))

    def under(mask: str) -> Column:
        chosen = [F.get("hashes", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"]
        return F.when(F.col("at") + len(mask) <= F.size("hashes"), F.xxhash64(F.lit(int(mask, 2)), *chosen))

    return places.select(key, F.explode(F.array(*map(under, masks))).alias("seed"), "at").where("seed is not null")


def _bounded(side: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``side``, which is stored, for a join: broadcast only if its rows are within the bound."""
    return F.broadcast(side) if side.count() <= rows else side


def contaminated(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, overlap: int = OVERLAP, agree: float = AGREE) -> DataFrame:
    """``doc_id, item_id, first_word, matched_words, item_words``: documents that hold passages of benchmark items.

    Reported is every pair in which ``overlap`` words in a row (or the whole
    item, if shorter) agree in at least the share ``agree``, word for word at
    one alignment; the alignment with most agreeing words stands for the pair,
    ``first_word`` is where the item would begin in the document. Items of
    fewer than seven words must agree in all of them. Case and punctuation do
    not count. NULL and empty texts, items of fewer than ``LEAST`` words and
    rows without an id match nothing. Other values of ``overlap`` and
    ``agree`` need masks that hit whatever they allow. Both tables need ``text`` and
    their id; other columns are ignored.
    """
    folder = run_dir(docs.sparkSession, "decontamination")
    items = benchmark.select("item_id", _words("text").alias("words")).where("item_id is not null").dropDuplicates()
    items = materialize(items, f"{folder}/items")
    short = items.where(F.size("words").between(max(map(len, SHORT_MASKS)), overlap - 1))
    test = _seeds(items.where(F.size("words") >= overlap), "item_id", masks)
    if not short.isEmpty():
        test = test.unionByName(_seeds(short, "item_id", SHORT_MASKS))
        masks += SHORT_MASKS
    brief = items.where(F.size("words").between(LEAST, max(map(len, SHORT_MASKS)) - 1))
    for size in sorted(row.size for row in brief.select(F.size("words").alias("size")).distinct().collect()):
        test = test.unionByName(_seeds(brief.where(F.size("words") == size), "item_id", ("1" * size,)))
        masks += () if "1" * size in masks else ("1" * size,)
    test = materialize(test.select("seed", "item_id", F.col("at").alias("item_at")), f"{folder}/seeds")
    training = _seeds(docs.select("doc_id", _words("text").alias("words")).where("doc_id is not null"), "doc_id", masks)
    hits = training.join(_bounded(test, BROADCAST_SEEDS), "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    hits = materialize(hits, f"{folder}/hits")

    near = docs.select("doc_id", "text").join(_bounded(hits), "doc_id")
    beside = near.select("doc_id", "item_id", "shift", _words("text").alias("doc_words")).join(_bounded(items), "item_id")
    same = F.transform("words", lambda word, i: F.coalesce(F.get("doc_words", i + F.col("shift")) == word, F.lit(False)).cast("int"))
    total = F.aggregate("same", F.lit(0), lambda a, b: a + b)
    length = F.least(F.lit(overlap), F.size("same"))
    aligned = beside.select("doc_id", "item_id", "shift", same.alias("same"))
    aligned = materialize(aligned.where(total >= length * agree), f"{folder}/aligned")
    run = lambda at: F.aggregate(F.slice("same", at + 1, length), F.lit(0), lambda a, b: a + b) >= length * agree
    found = aligned.where(F.exists(F.sequence(F.lit(0), F.size("same") - length), run))
    best = F.max(F.struct(total.alias("matched"), (-F.col("shift")).alias("before"), F.size("same").alias("words"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id",
        "item_id",
        (-F.col("best.before")).alias("first_word"),
        F.col("best.matched").alias("matched_words"),
        F.col("best.words").alias("item_words"),
    )
