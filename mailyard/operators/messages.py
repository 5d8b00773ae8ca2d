"""Building the typed ``emails`` table from raw message files.

All steps are projections over ``path, content`` rows: no shuffle, no
Python. A file is rejected, with one reason, when it is empty, has no
Message-ID, has a head line that is neither a field nor a continuation, is
multipart, or has no usable Date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.functions import body as B
from mailyard.functions import headers as H
from mailyard.functions.dates import utc_date as utc_date_expr
from mailyard.functions.text import latin1, null_if_empty
from mailyard.schemas import EMAIL_COLUMNS

# Reject reasons, in the order in which they are tested.
REJECT_REASONS = ["empty", "no_message_id", "malformed_head", "multipart", "bad_date"]

_STRING_COLUMNS = [
    "message_id", "sender", "recipients", "copied_recipients",
    "blind_copied_recipients", "subject", "sender_name", "recipient_names",
    "copied_names", "blind_copied_names", "body",
]


def _extra(files: DataFrame) -> list[str]:
    return [c for c in files.columns if c not in ("path", "content")]


def _split(files: DataFrame) -> DataFrame:
    parts = H.split_message(latin1(F.col("content")))
    extra = _extra(files)
    return files.select(
        "path",
        *extra,
        F.length("content").alias("content_bytes"),
        parts.alias("_parts"),
    ).select(
        "path",
        *extra,
        "content_bytes",
        H.head_of(F.col("_parts")).alias("_head"),
        H.raw_body_of(F.col("_parts")).alias("_raw_body"),
    )


def _with_fields(split: DataFrame) -> DataFrame:
    head = F.col("_head")
    cols = [H.header_value(head, name).alias(col) for col, name in H.HEADER_NAMES.items()]
    return split.select(
        "*",
        *cols,
        H.header_value(head, "content-transfer-encoding").alias("_encoding"),
        H.header_value(head, "content-type").alias("_content_type"),
    )


def message_headers(files: DataFrame) -> DataFrame:
    """``path`` plus the eleven headers, verbatim; absent → NULL, empty → ''."""
    return _with_fields(_split(files)).select("path", *H.HEADER_NAMES.keys())


def _body(df: DataFrame) -> DataFrame:
    multipart = B.is_multipart(F.col("_content_type"))
    decoded = B.transfer_decode(F.col("_raw_body"), F.col("_encoding"))
    return df.withColumn("_multipart", multipart).withColumn(
        "body", F.when(~F.col("_multipart"), decoded)
    )


def message_body(files: DataFrame) -> DataFrame:
    """``path, body``: payload after the first empty line, transfer-decoded.

    Multipart messages get NULL; a message without an empty line gets ''.
    """
    return _body(_with_fields(_split(files))).select("path", "body")


def message_key(headers: DataFrame) -> DataFrame:
    """``path, message_id_h, message_id`` from :func:`message_headers` rows."""
    return headers.select(
        "path", "message_id_h", H.message_key(F.col("message_id_h")).alias("message_id")
    )


def utc_date(headers: DataFrame) -> DataFrame:
    """``path, date_h, date`` with the Date header converted to UTC."""
    return headers.select("path", "date_h", utc_date_expr(F.col("date_h")).alias("date"))


def display_names(headers: DataFrame) -> DataFrame:
    """The four X- headers as '|'-separated name lists."""
    return headers.select(
        "path",
        H.display_names(F.col("x_from_h")).alias("sender_name"),
        H.display_names(F.col("x_to_h")).alias("recipient_names"),
        H.display_names(F.col("x_cc_h")).alias("copied_names"),
        H.display_names(F.col("x_bcc_h")).alias("blind_copied_names"),
    )


def parsed_messages(files: DataFrame) -> DataFrame:
    """Every message file with all derived columns and its reject reason.

    ``reject_reason`` is NULL for accepted files. This is the one projection
    that :func:`emails_table`, :func:`rejects` and the quality reports share.
    Columns of ``files`` other than ``path`` and ``content`` pass through.

    Only the columns that a caller uses are computed: a count of senders
    decodes no body. A filter on ``reject_reason`` stays above the parse,
    because the reason is tied to the partition number, which Spark does not
    move filters through. Pushed down, it would be rewritten in terms of the
    parsing expressions, and every file would be split once per header that
    the reason reads.
    """
    extra = _extra(files)
    df = _body(_with_fields(_split(files)))
    df = df.select(
        "*",
        H.message_key(F.col("message_id_h")).alias("_key"),
        utc_date_expr(F.col("date_h")).alias("date"),
        H.display_names(F.col("x_from_h")).alias("sender_name"),
        H.display_names(F.col("x_to_h")).alias("recipient_names"),
        H.display_names(F.col("x_cc_h")).alias("copied_names"),
        H.display_names(F.col("x_bcc_h")).alias("blind_copied_names"),
        B.forward_flag(F.col("subject_h"), F.col("body")).alias("is_forwarded"),
        B.chain_count(F.col("body")).alias("chain_count"),
        H.malformed_head(F.col("_head")).alias("_malformed"),
    )
    reason = (
        F.when(F.col("content_bytes") == 0, F.lit("empty"))
        .when(F.col("message_id_h").isNull(), F.lit("no_message_id"))
        .when(F.col("_malformed"), F.lit("malformed_head"))
        .when(F.col("_multipart"), F.lit("multipart"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
    )
    return df.select(
        "path",
        *extra,
        "content_bytes",
        *H.HEADER_NAMES.keys(),
        F.col("_encoding").alias("transfer_encoding"),
        null_if_empty(F.col("_key")).alias("message_id"),
        null_if_empty(F.col("from_h")).alias("sender"),
        null_if_empty(F.col("to_h")).alias("recipients"),
        null_if_empty(F.col("cc_h")).alias("copied_recipients"),
        null_if_empty(F.col("bcc_h")).alias("blind_copied_recipients"),
        null_if_empty(F.col("subject_h")).alias("subject"),
        "date",
        "sender_name",
        "recipient_names",
        "copied_names",
        "blind_copied_names",
        null_if_empty(F.col("body")).alias("body"),
        "is_forwarded",
        (F.col("chain_count") > 0).alias("is_chain"),
        "chain_count",
        F.col("path").alias("source_folder"),
        F.when(F.spark_partition_id() >= 0, reason).alias("reject_reason"),
    )


def emails_table(files: DataFrame) -> DataFrame:
    """The 16-column ``emails`` table of every accepted message file."""
    return accepted(parsed_messages(files))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).select(*EMAIL_COLUMNS)


def rejects(parsed: DataFrame) -> DataFrame:
    """``path, reason`` of every rejected message file."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "path", F.col("reject_reason").alias("reason")
    )


def forward_flags(files: DataFrame) -> DataFrame:
    """``path, is_forwarded`` for every message file."""
    return parsed_messages(files).select("path", "is_forwarded")


def chain_depths(files: DataFrame) -> DataFrame:
    """``path, is_chain, chain_count`` for every message file."""
    return parsed_messages(files).select("path", "is_chain", "chain_count")


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Rejected files per reason, with the smallest example path."""
    return (
        parsed.where(F.col("reject_reason").isNotNull())
        .groupBy(F.col("reject_reason").alias("reason"))
        .agg(F.count("*").alias("files"), F.min("path").alias("example_path"))
    )
