"""Small string helpers shared by the parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailyard.schemas import STRIP_CHARS

# Bytes decode as ISO-8859-1: one character per byte, and every byte value
# round-trips, so stray high bytes never fail a decode.
LATIN1 = "ISO-8859-1"


def latin1(content: Column) -> Column:
    """Decode a binary column one character per byte."""
    return F.decode(content, LATIN1)


def strip(c: Column) -> Column:
    """Remove leading and trailing space, tab, LF, CR, VT and FF."""
    return F.btrim(c, F.lit(STRIP_CHARS))


def null_if_empty(c: Column) -> Column:
    """Map the empty string to NULL, as a CSV load with ``null ''`` does."""
    return F.nullif(c, F.lit(""))


def drop_last_char(c: Column) -> Column:
    """Remove the final character; '' stays ''."""
    return F.substring(c, F.lit(1), F.greatest(F.length(c) - 1, F.lit(0)))
