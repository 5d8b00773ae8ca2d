"""Data-quality checks and reconciliation reports.

Catalog tables here cannot enforce NOT NULL or primary keys, so the checks
are jobs: one aggregation per table for NULL counts, one grouping per key
for repeats, one anti join for orphans. All counts are 0 on clean data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.functions import headers as H
from mailyard.operators.common import side_by_side
from mailyard.schemas import EMAILS_REQUIRED, USERS_REQUIRED


def _null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "violations").select(
        F.lit(table).alias("table_name"), "column_name", F.col("violations").cast("long")
    )


def check_not_null(emails: DataFrame, users: DataFrame) -> DataFrame:
    """NULL counts of the seven required email and two required user columns."""
    return _null_counts(emails, "emails", EMAILS_REQUIRED).unionByName(
        _null_counts(users, "users", USERS_REQUIRED)
    )


def _repeats(df: DataFrame, table: str, key: str) -> DataFrame:
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), "key_value", "occurrences")
    )


def check_primary_key(emails: DataFrame, users: DataFrame) -> DataFrame:
    """Key values held by two or more rows, in emails and in the directory."""
    return _repeats(emails, "emails", "message_id").unionByName(
        _repeats(users, "users", "email_address")
    )


def quarantine_reasons(emails: DataFrame) -> DataFrame:
    """``emails`` with ``reason``: why a row would fail the load checks, NULL for rows that load.

    ``null_<column>`` names the first required column that is NULL. Of the
    other rows with one key, the one with the smallest ``source_folder``
    loads and the rest are ``repeated_key``.
    """
    nulls = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in EMAILS_REQUIRED]
    marked = emails.withColumn("reason", F.coalesce(*nulls))
    repeated = (
        marked.where("reason is null")
        .groupBy("message_id")
        .agg(F.min("source_folder").alias("_first"), F.count("*").alias("_rows"))
        .where("_rows > 1")
        .drop("_rows")
    )
    again = F.when(F.col("source_folder") != F.col("_first"), F.lit("repeated_key"))
    return marked.join(repeated, "message_id", "left").select(*emails.columns, F.coalesce("reason", again).alias("reason"))


def integrity_report(emails: DataFrame, users: DataFrame) -> DataFrame:
    """All checks as ``check_name, violations`` rows."""
    nulls = check_not_null(emails, users).select(
        F.concat(F.lit("null_"), F.col("column_name")).alias("check_name"), "violations"
    )
    keys = check_primary_key(emails, users)
    repeated = keys.groupBy("table_name").agg(F.count("*").alias("n"))
    names = (
        emails.sparkSession.createDataFrame(
            [("emails", "repeated_message_id"), ("users", "repeated_email_address")],
            "table_name string, check_name string",
        )
    )
    repeated = names.join(repeated, "table_name", "left").select(
        "check_name", F.coalesce("n", F.lit(0)).cast("long").alias("violations")
    )
    from mailyard.operators.reports import orphan_senders

    orphans = orphan_senders(emails, users).select(
        F.lit("orphan_senders").alias("check_name"), F.col("orphan_senders").cast("long").alias("violations")
    )
    return nulls.unionByName(repeated).unionByName(orphans)


def control_totals(mail_files: DataFrame, message_files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Reconcile listed files with message files, emails and rejects."""
    listed = mail_files.agg(F.count_distinct("path").alias("distinct_paths"))
    files = message_files.agg(F.count("*").alias("message_files"))
    outcome = parsed.agg(
        F.count_if(F.col("reject_reason").isNull()).alias("emails"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejects"),
        F.count_distinct(F.when(F.col("reject_reason").isNull(), F.col("message_id"))).alias(
            "distinct_message_ids"
        ),
    )
    return (
        side_by_side(listed, files, outcome)
        .select(
            "distinct_paths",
            "message_files",
            (F.col("distinct_paths") - F.col("message_files")).alias("skipped_files"),
            "emails",
            "rejects",
            "distinct_message_ids",
        )
    )


DEFECTS = [
    "no_to",
    "no_subject",
    "no_x_from",
    "short_x_to",
    "folded_address",
    "crlf",
    "high_bytes",
    "encoded_body",
]


def header_quality_report(files: DataFrame) -> DataFrame:
    """Message files per header defect; all eight defects always listed.

    ``files`` are ``path, content`` message files. One projection and one
    global aggregation: no join, no shuffle beyond the final partial sums.
    """
    from mailyard.operators.messages import parsed_messages

    text = F.decode("content", "ISO-8859-1")
    marked = files.select(
        "path",
        "content",
        (F.locate("\r\n", text) > 0).alias("crlf"),
        text.rlike("[\\x{80}-\\x{FF}]").alias("high_bytes"),
    )
    parsed = parsed_messages(marked)
    tokens_to = F.size(F.split(F.col("to_h"), ","))
    tokens_names = F.size(F.split(F.coalesce(H.display_names(F.col("x_to_h")), F.lit("")), "[|]"))
    enc = F.lower(F.trim(F.col("transfer_encoding")))
    flags = parsed.select(
        F.col("to_h").isNull().alias("no_to"),
        F.coalesce(F.col("subject_h") == "", F.lit(True)).alias("no_subject"),
        F.coalesce(F.col("x_from_h") == "", F.lit(True)).alias("no_x_from"),
        F.coalesce(F.col("to_h").isNotNull() & (tokens_to > tokens_names), F.lit(False)).alias("short_x_to"),
        (
            F.coalesce(F.col("to_h").rlike("[\r\n]"), F.lit(False))
            | F.coalesce(F.col("cc_h").rlike("[\r\n]"), F.lit(False))
            | F.coalesce(F.col("bcc_h").rlike("[\r\n]"), F.lit(False))
        ).alias("folded_address"),
        "crlf",
        "high_bytes",
        F.coalesce(enc.isin("base64", "quoted-printable"), F.lit(False)).alias("encoded_body"),
    )
    counts = flags.agg(*[F.count_if(F.col(d)).alias(d) for d in DEFECTS])
    return counts.unpivot([], DEFECTS, "defect", "files").select(
        "defect", F.col("files").cast("long")
    )


def archive_tree_consistency(tree_emails: DataFrame, archive_emails: DataFrame, archive_rejects: DataFrame) -> DataFrame:
    """Per mailbox: emails from the tree and from archives, shared keys, rejects.

    The mailbox is the first segment of ``source_folder``. Every count is a
    partial aggregation per mailbox, then one outer join of small per-mailbox
    rows; shared keys are de-duplicated on (mailbox, key) before counting so
    a large mailbox never lands whole in one task.
    """

    def mailbox(c: str):
        return F.substring_index(F.col(c), "/", 1).alias("mailbox")

    def counts(df: DataFrame, folder: str, name: str) -> DataFrame:
        return df.groupBy(mailbox(folder)).agg(F.count("*").alias(name))

    def keys(df: DataFrame) -> DataFrame:
        return df.where(F.col("message_id").isNotNull()).select(mailbox("source_folder"), "message_id").distinct()

    shared = (
        keys(tree_emails)
        .join(keys(archive_emails), ["mailbox", "message_id"])
        .groupBy("mailbox")
        .agg(F.count("*").alias("shared_ids"))
    )
    result = (
        counts(tree_emails, "source_folder", "tree_emails")
        .join(counts(archive_emails, "source_folder", "archive_emails"), "mailbox", "full")
        .join(shared, "mailbox", "left")
        .join(counts(archive_rejects, "path", "archive_rejects"), "mailbox", "full")
    )
    return result.select(
        "mailbox",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("tree_emails", "archive_emails", "shared_ids", "archive_rejects")],
    )
