"""Message body decoding: transfer encodings undone, no charset applied.

Text columns hold one character per byte (ISO-8859-1), so a decoded byte is
simply the character with that code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailyard.functions.text import LATIN1

# The marker that opens a quoted earlier message in a reply chain.
CHAIN_MARKER = "-----Original Message-----"


def decode_base64(body: Column) -> Column:
    """Base64 body with its line breaks ignored; undecodable text stays."""
    packed = F.regexp_replace(body, r"[\r\n]", "")
    return F.coalesce(F.decode(F.try_to_binary(packed, F.lit("base64")), LATIN1), body)


def decode_quoted_printable(body: Column) -> Column:
    """Remove soft line breaks and turn every ``=XX`` into the byte 0xXX."""
    unfolded = F.regexp_replace(body, r"=\r?\n", "")
    pieces = F.split(unfolded, r"(?==[0-9A-Fa-f]{2})")

    def decode_piece(p: Column) -> Column:
        byte = F.decode(F.unhex(F.substring(p, 2, 2)), LATIN1)
        return F.when(
            p.rlike(r"^=[0-9A-Fa-f]{2}"),
            F.concat(byte, F.substring(p, 4, 1 << 30)),
        ).otherwise(p)

    return F.array_join(F.transform(pieces, decode_piece), "")


def transfer_decode(raw_body: Column, encoding: Column) -> Column:
    """Undo the Content-Transfer-Encoding named by ``encoding``."""
    enc = F.lower(F.trim(encoding))
    return (
        F.when(enc == "base64", decode_base64(raw_body))
        .when(enc == "quoted-printable", decode_quoted_printable(raw_body))
        .otherwise(raw_body)
    )


def is_multipart(content_type: Column) -> Column:
    return F.coalesce(F.lower(F.ltrim(content_type)).startswith("multipart/"), F.lit(False))


def chain_count(body: Column) -> Column:
    """Non-overlapping occurrences of the exact chain marker; 0 for NULL."""
    removed = F.length(F.replace(body, F.lit(CHAIN_MARKER), F.lit("")))
    n = ((F.length(body) - removed) / F.lit(len(CHAIN_MARKER))).cast("int")
    return F.coalesce(n, F.lit(0))


def _has_forward_tag(text: Column) -> Column:
    low = F.lower(text)
    return F.coalesce(low.contains("fw:") | low.contains("fwd:"), F.lit(False))


def forward_flag(subject: Column, body: Column) -> Column:
    """True when 'fw:' or 'fwd:' occurs in the subject or body, any case."""
    return _has_forward_tag(subject) | _has_forward_tag(body)
