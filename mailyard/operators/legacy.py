"""CSV exports of an earlier run: load, quarantine, merge and compare.

Export files arrive as rows (``file_name, kind, exported_at, content``).
Each file is cut into CSV records on the executors, one task per group of
files: a quoted field may span lines, a line break outside quotes ends the
record. Every record keeps its raw text and its fields; typing and the fit
rules are then plain column expressions, so loaded and rejected records are
two filters of one table and every record is accounted for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.schemas import EMAIL_COLUMNS, USER_COLUMNS

RECORDS_SCHEMA = (
    "file_name string, kind string, exported_at timestamp, record_no bigint, "
    "record string, fields array<string>"
)

#: Records leave a task in batches of about this many characters.
BATCH_BYTES = 16 << 20

LEGACY_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"
LEGACY_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Spellings of booleans in the earlier run's files.
TRUE_TEXT = "True"
FALSE_TEXT = "False"


def split_records(text: str) -> Iterator[tuple[str, list[str | None]]]:
    """Cut CSV text, one record at a time, into ``(raw record, fields)``; an empty field is None.

    Records end at CRLF outside quotes. Quoted fields keep their line breaks
    and doubled quotes stand for one quote; a quote inside an unquoted field,
    a lone CR or a lone LF is ordinary text. Fields may have any length, and
    no text is refused.
    """
    import re

    plain = r"((?:[^,\r]+|\r(?!\n))*)"
    field = re.compile(rf'"((?:[^"]+|"")*)(?:"|\Z){plain}|{plain}')
    at = 0
    while at < len(text):
        start, fields = at, []
        while True:
            found = field.match(text, at)
            quoted, rest, unquoted = found.groups()
            value = unquoted if quoted is None else quoted.replace('""', '"') + rest
            fields.append(value or None)
            at = found.end()
            if text[at : at + 1] != ",":
                break
            at += 1
        yield text[start:at], fields
        at += 2


def record_batches(batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The records of every file in ``batches``, in batches of about ``batch_bytes`` and one record at least."""
    for batch in batches:
        for i, content in enumerate(batch.column("content")):
            own = {name: batch.column(name).slice(i, 1) for name in ("file_name", "kind", "exported_at")}
            rows, size, done = [], 0, 0

            def cut() -> pa.RecordBatch:
                again = pa.array([0] * len(rows), pa.int32())
                records, fields = zip(*rows, strict=True)
                numbers = pa.array(range(done + 1, done + len(rows) + 1), pa.int64())
                columns = [*(c.take(again) for c in own.values()), numbers, pa.array(records, pa.string()), pa.array(fields, pa.list_(pa.string()))]
                return pa.RecordBatch.from_arrays(columns, [*own, "record_no", "record", "fields"])

            for record in split_records((content.as_py() or b"").decode("latin-1")):
                rows.append(record)
                size += len(record[0])
                if size >= batch_bytes:
                    yield cut()
                    done += len(rows)
                    rows, size = [], 0
            if rows:
                yield cut()


def legacy_records(legacy_exports: DataFrame) -> DataFrame:
    """One row per CSV record of every export file, with its raw text."""
    return legacy_exports.select("file_name", "kind", "exported_at", "content").mapInArrow(
        record_batches, RECORDS_SCHEMA
    )


def _boolean(c: Column) -> Column:
    return F.when(c == TRUE_TEXT, F.lit(True)).when(c == FALSE_TEXT, F.lit(False))


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def typed_emails(records: DataFrame) -> DataFrame:
    """Emails records typed by position, with ``reason`` NULL when they fit."""
    # A wall-clock cast, independent of the session time zone; the pattern
    # guard keeps other formats that casts accept out.
    date = F.when(_field(6).rlike(LEGACY_TIMESTAMP_PATTERN), _field(6).try_cast("timestamp_ntz"))
    count = _field(14).try_cast("int")
    typed = records.where(F.col("kind") == "emails").select(
        "file_name",
        "exported_at",
        "record",
        F.size("fields").alias("_n"),
        *[_field(i).alias(c) for i, c in enumerate(EMAIL_COLUMNS) if c not in _TYPED],
        date.alias("date"),
        _boolean(_field(12)).alias("is_forwarded"),
        _boolean(_field(13)).alias("is_chain"),
        F.when(_field(14).rlike(r"^[+-]?[0-9]+$"), count).alias("chain_count"),
    )
    reason = (
        F.when(F.col("_n") != len(EMAIL_COLUMNS), F.lit("field_count"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.col("is_forwarded").isNull() | F.col("is_chain").isNull(), F.lit("bad_boolean"))
        .when(F.col("chain_count").isNull(), F.lit("bad_integer"))
    )
    return typed.withColumn("reason", reason)


_TYPED = {"date", "is_forwarded", "is_chain", "chain_count"}


def typed_users(records: DataFrame) -> DataFrame:
    """Users records typed by position, with ``reason`` NULL when they fit."""
    typed = records.where(F.col("kind") == "users").select(
        "file_name",
        "exported_at",
        "record",
        F.size("fields").alias("_n"),
        _field(0).alias("email_address"),
        _field(1).alias("user_name"),
        _boolean(_field(2)).alias("is_employee"),
    )
    reason = (
        F.when(F.col("_n") != len(USER_COLUMNS), F.lit("field_count"))
        .when(F.col("email_address").isNull(), F.lit("empty_address"))
        .when(F.col("is_employee").isNull(), F.lit("bad_boolean"))
    )
    return typed.withColumn("reason", reason)


def loaded_emails(typed: DataFrame) -> DataFrame:
    """Fitting emails records: the 16 columns plus ``file_name, exported_at``."""
    return typed.where(F.col("reason").isNull()).select(*EMAIL_COLUMNS, "file_name", "exported_at")


def loaded_users(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNull()).select(*USER_COLUMNS, "file_name")


def record_rejects(typed: DataFrame) -> DataFrame:
    """``file_name, record, reason`` of every record that does not fit."""
    return typed.where(F.col("reason").isNotNull()).select("file_name", "record", "reason")


def file_totals(legacy_exports: DataFrame, typed: DataFrame) -> DataFrame:
    """Per export file: records, loaded and rejected; files without records too."""
    counts = typed.groupBy("file_name").agg(
        F.count("*").alias("records"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("loaded"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )
    files = legacy_exports.select("file_name", "kind").distinct()
    return files.join(counts, "file_name", "left").select(
        "file_name",
        "kind",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("records", "loaded", "rejected")],
    )


def latest_per_key(legacy: DataFrame, tie: str) -> DataFrame:
    """Per ``message_id``: the row of the latest export, ties by greatest ``tie``.

    One partial aggregation per key with ``max_by``: a key exported many
    times keeps one candidate per task before the shuffle.
    """
    cols = [c for c in legacy.columns if c != "message_id"]
    order = F.struct("exported_at", tie, F.xxhash64(*cols))  # the last settles rows of one file
    kept = legacy.groupBy("message_id").agg(F.max_by(F.struct(*cols), order).alias("k"))
    return kept.select("message_id", *[F.col(f"k.{c}").alias(c) for c in cols])


def merge_legacy(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Current rows unchanged plus latest legacy rows for keys current lacks.

    ``current`` holds the 16 columns and ``origin``; ``legacy`` the rows of
    the legacy load. Applying the merge to its own result changes nothing.
    """
    kept = latest_per_key(legacy, "source_folder").select(*EMAIL_COLUMNS)
    known = current.select(F.col("message_id").alias("_known"))
    new = kept.join(known, F.col("message_id").eqNullSafe(F.col("_known")), "left_anti")
    return current.select(*EMAIL_COLUMNS, "origin").unionByName(new.withColumn("origin", F.lit("legacy")))


def _text(c: str, dtype: str) -> Column:
    col = F.col(c)
    if dtype == "timestamp_ntz":
        return F.substring(col.cast("string"), 1, 19)  # date_format would use the session's time zone
    if dtype == "boolean":
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    return col.cast("string")


def legacy_current_diff(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """One row per (message_id, column) whose value differs between runs.

    ``legacy`` holds load rows (latest export per key is kept, ties by
    greatest file name); ``current`` one row per key. The 15 compared
    columns are rendered as text and unpivoted into one array per message,
    so the comparison stays a single inner join on the key.
    """
    kinds = dict(current.dtypes)
    compared = [c for c in EMAIL_COLUMNS if c != "message_id"]
    old = latest_per_key(legacy, "file_name").select(
        "message_id", *[_text(c, kinds[c]).alias(f"old_{c}") for c in compared]
    )
    new = current.select("message_id", *[_text(c, kinds[c]).alias(f"new_{c}") for c in compared])
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"old_{c}").alias("legacy_value"), F.col(f"new_{c}").alias("current_value"))
            for c in compared
        ]
    )
    return (
        old.join(new, "message_id")
        .select("message_id", F.explode(pairs).alias("d"))
        .select("message_id", "d.*")
        .where(~F.col("legacy_value").eqNullSafe(F.col("current_value")))
    )
