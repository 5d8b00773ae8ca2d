"""Winnowed fingerprints of texts (Schleimer, Wilkerson and Aiken, 2003).

Every group of ``group`` neighbouring words is hashed, and from every
``window`` neighbouring groups the least hash is kept, the rightmost one if
several tie. Two texts that share ``window + group - 1`` words in a row
therefore always share a mark, and every mark tells where it came from.
Everything runs as built-in Spark functions, row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP, WINDOW = 3, 8
_PLACES = (1 << 31) - 1


def _rotated(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits)) if bits else value


def winnow(df: DataFrame, text: str, marks: str, group: int = GROUP, window: int = WINDOW) -> DataFrame:
    """Add ``marks``: the fingerprint of column ``text``, in text order.

    A mark holds a 32-bit hash above the group's place counted from the
    greatest, so the least mark is the least hash at the rightmost place; see
    ``mark_hashes`` and ``mark_places``. Words are runs without white space. A
    text with fewer words than ``group`` is one group; NULL and empty texts have no marks.
    """
    words = F.filter(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), r"\s+"), lambda word: word != "")
    step = df.withColumn("_hashes", F.transform(words, lambda word: F.xxhash64(word)))
    places = F.greatest(F.size("_hashes") - (group - 1), F.lit(1))

    def mark(place: Column) -> Column:
        # A rolling hash: the exclusive or of the words' hashes, each turned by its distance from the last.
        rolled = _rotated(F.coalesce(F.get("_hashes", place), F.lit(0)), group - 1)
        for i in range(1, group):
            rolled = rolled.bitwiseXOR(_rotated(F.coalesce(F.get("_hashes", place + i), F.lit(0)), group - 1 - i))
        return F.shiftleft(F.shiftrightunsigned(rolled, 32), 31).bitwiseOR((F.lit(_PLACES) - place).cast("long"))

    none = F.array().cast("array<bigint>")
    grouped = F.transform(F.sequence(F.lit(0), places - 1), mark)
    step = step.withColumn("_least", F.when(F.size("_hashes") > 0, grouped).otherwise(none)).drop("_hashes")
    step = step.withColumn("_windows", F.greatest(F.size("_least") - (window - 1), F.lit(1)))
    width = 1
    while width < window:  # the least of twice as many groups, up to a whole window
        shift = min(width, window - width)
        later = F.slice("_least", shift + 1, F.greatest(F.size("_least"), F.lit(1)))
        step = step.withColumn("_least", F.zip_with("_least", later, lambda a, b: F.least(a, b)))
        width += shift
    return step.withColumn(marks, F.array_distinct(F.slice("_least", F.lit(1), F.col("_windows")))).drop("_least", "_windows")


def mark_hashes(marks: str) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(marks, lambda mark: F.shiftrightunsigned(mark, 31)))


def mark_places(marks: str) -> Column:
    """The number of the first word of every mark, from 0."""
    return F.transform(marks, lambda mark: (F.lit(_PLACES) - mark.bitwiseAND(F.lit(_PLACES))).cast("int"))


def likeness(a: str, b: str) -> Column:
    """The share of hashes that two arrays of distinct hashes have in common; 1 if both are empty."""
    common = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - common
    return F.when(either == 0, F.lit(1.0)).otherwise(common / either)
