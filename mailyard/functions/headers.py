"""RFC 822 head parsing as column expressions.

A message splits once at its first empty line into a head and a body. The
head splits into fields at every line break not followed by a space or tab,
so folded continuation lines stay inside their field. A header's value is
the first field whose name (text before the first colon) equals it ignoring
case, with leading spaces and tabs removed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailyard.functions.text import drop_last_char, null_if_empty

# The first empty line: either the file starts with a line break, or a line
# break is followed directly by another one. LF and CRLF both occur.
HEAD_BODY_SEPARATOR = r"(?:^|\r?\n)\r?\n"

# A field ends at a line break that is not followed by folding whitespace.
FIELD_SEPARATOR = r"\r?\n(?![ \t])"

# A well-formed head line is a continuation (leading space or tab) or starts
# with a field name of printable ASCII other than space and colon, then ':'.
HEAD_LINE = r"^(?:[ \t]|[!-9;-~]+:)"

# The headers the warehouse reads, keyed by the column name they land in.
HEADER_NAMES = {
    "message_id_h": "message-id",
    "date_h": "date",
    "from_h": "from",
    "to_h": "to",
    "cc_h": "cc",
    "bcc_h": "bcc",
    "subject_h": "subject",
    "x_from_h": "x-from",
    "x_to_h": "x-to",
    "x_cc_h": "x-cc",
    "x_bcc_h": "x-bcc",
}


def split_message(text: Column) -> Column:
    """Array of at most two elements: the head and, if present, the body."""
    return F.split(text, HEAD_BODY_SEPARATOR, 2)


def head_of(parts: Column) -> Column:
    return F.get(parts, 0)


def raw_body_of(parts: Column) -> Column:
    """Text after the first empty line; '' when the message has none."""
    return F.coalesce(F.get(parts, 1), F.lit(""))


def head_fields(head: Column) -> Column:
    """The head's fields, continuation lines folded into their field."""
    return F.split(head, FIELD_SEPARATOR)


def header_value(head: Column, name: str) -> Column:
    """Value of the first field called ``name`` (ignoring case), else NULL.

    A field starts at the beginning of a head line; its value runs from
    after the colon and any spaces or tabs up to the first line break that
    is not followed by a space or tab (continuation lines and their breaks
    stay in the value; the CR of a closing CRLF does not). One regular
    expression per header: UNIX-lines mode so that only LF starts a line,
    and a lazy single-character repetition, which the JVM matches without
    recursion however long a folded header is.
    """
    start = rf"(?imd)^{re.escape(name)}:"
    value = rf"(?imds)^{re.escape(name)}:[ \t]*+(.*?)\r?(?:\n(?![ \t])|\z)"
    return F.when(head.rlike(start), F.regexp_extract(head, value, 1))


def malformed_head(head: Column) -> Column:
    """True when some head line is neither a field nor a continuation."""
    return F.exists(
        F.split(head, r"\r?\n"),
        lambda line: (line != F.lit("")) & ~line.rlike(HEAD_LINE),
    )


def message_key(message_id_h: Column) -> Column:
    """Warehouse key: the Message-ID without dots, brackets, '@' and letters.

    The key is lossy on purpose: '<1.23@x>' and '<12.3@x>' both give '123'.
    """
    return F.regexp_replace(message_id_h, r"[.<>@A-Za-z]", "")


def display_names(x_header: Column) -> Column:
    """Turn an X- display header into a '|'-separated list of names.

    Each '<...>' on one line, with one directly following comma, becomes '|',
    and the last character of the result is always removed; the empty result
    becomes NULL.
    """
    replaced = F.regexp_replace(x_header, r"<[^>\n]*>,?", "|")
    return null_if_empty(drop_last_char(replaced))
