"""Conversations: threads by subject, reply latency, quoted messages, copies."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.functions.body import CHAIN_MARKER
from mailyard.functions.dates import epoch_seconds
from mailyard.schemas import EMAIL_COLUMNS
from mailyard.session import materialize, run_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; other characters stay as they are."""
    return F.translate(c, _UPPER, _LOWER)


def thread_key(subject: Column) -> Column:
    """Subject without reply/forward prefixes, whitespace collapsed.

    Lower-cased (ASCII); leading 're:', 'fw:' and 'fwd:' removed repeatedly
    with the whitespace around them; runs of whitespace become one space;
    ends trimmed. '' for a subject that is only prefixes.
    """
    low = ascii_lower(subject)
    bare = F.regexp_replace(low, r"^(?:\s*(?:re|fwd?):\s*)+", "")
    return F.btrim(F.regexp_replace(bare, r"\s+", " "), F.lit(" \t\n\r\x0b\x0c"))


def with_thread(emails: DataFrame) -> DataFrame:
    return emails.withColumn("thread", thread_key(F.col("subject"))).where(
        F.col("thread").isNotNull() & (F.col("thread") != "")
    )


def subject_threads(emails: DataFrame) -> DataFrame:
    """One row per conversation with its size, senders, dates and depth."""
    threaded = with_thread(emails)
    summary = threaded.groupBy("thread").agg(
        F.count("*").alias("messages"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("chain_count").alias("max_chain_count"),
    )
    senders = (
        threaded.where(F.col("sender").isNotNull())
        .select("thread", "sender")
        .distinct()
        .groupBy("thread")
        .agg(F.count("*").alias("senders"))
    )
    return summary.join(senders, "thread", "left").select(
        "thread",
        "messages",
        F.coalesce("senders", F.lit(0).cast("long")).alias("senders"),
        "first_date",
        "last_date",
        "max_chain_count",
    )


class Message(NamedTuple):
    """What a reply's parent is chosen by; ``at`` and ``hour`` count from the epoch."""

    thread: str
    hour: int
    at: int
    source_folder: str
    sender: str | None
    message_id: str | None
    is_reply: bool


_MESSAGE = "thread string, hour long, at long, source_folder string, sender string, message_id string, is_reply boolean"
_REPLY = "source_folder string, parent_folder string, thread string, latency_seconds long"


def _can_answer(message: Message, latest: list[Message]) -> bool:
    """Whether a reply by some sender with some key must pass over all of ``latest`` but not ``message``."""
    if not latest:
        return True
    first = latest[0]
    keys = {m.message_id for m in latest if m.sender != first.sender}
    senders = {m.sender for m in latest if m.message_id != first.message_id}
    return (message.sender != first.sender and len(keys) < 2 and message.message_id not in keys) or (
        message.message_id != first.message_id and len(senders) < 2 and message.sender not in senders
    )


def _with_latest(message: Message, latest: list[Message]) -> list[Message]:
    """``latest`` (newest first) after one more message: at most five that can be a later reply's parent."""
    kept = [message]
    for earlier in latest:
        if _can_answer(earlier, kept):
            kept.append(earlier)
    return kept


def _by_hour(step: Callable[[Iterator[Message]], Iterator[tuple]], schema: str, messages: DataFrame, *keys: str) -> DataFrame:
    """Run ``step`` over the messages of each task, oldest first within thread and hour; ``keys`` stay together."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (Message(*row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for found in batched(step(rows), 10_000):
            types = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
            columns = zip(zip(*found, strict=True), schema.split(", "), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, types[f.split()[1]]) for c, f in columns], names)

    # The greatest folder comes first, so that of messages at one time the smallest counts as the newest.
    order = ["thread", "hour", "at", F.col("source_folder").desc()]
    return messages.repartition(*keys).sortWithinPartitions(*order).mapInArrow(run, schema)


def _hour_ends(messages: Iterator[Message]) -> Iterator[Message]:
    """The possible parents that each hour of a thread leaves."""
    for _, hour in groupby(messages, itemgetter(0, 1)):
        latest: list[Message] = []
        for message in hour:
            latest = _with_latest(message, latest)
        yield from latest


def _hour_starts(ends: Iterator[Message]) -> Iterator[Message]:
    """The possible parents from before each hour, marked with that hour."""
    for _, thread in groupby(ends, itemgetter(0)):
        latest: list[Message] = []
        for number, hour in groupby(thread, itemgetter(1)):
            yield from (m._replace(hour=number, is_reply=False) for m in latest)
            for message in hour:
                latest = _with_latest(message, latest)


def _answered(messages: Iterator[Message]) -> Iterator[tuple]:
    for _, hour in groupby(messages, itemgetter(0, 1)):
        latest: list[Message] = []
        for _, same_time in groupby(hour, itemgetter(2)):
            before = latest
            for m in same_time:
                if m.is_reply:
                    parent = next((p for p in before if p.sender != m.sender and p.message_id != m.message_id), None)
                    if parent:
                        yield m.source_folder, parent.source_folder, m.thread, m.at - parent.at
                latest = _with_latest(m, latest)


def reply_latency(emails: DataFrame) -> DataFrame:
    """For each reply, the latest earlier message of its thread by another sender and with another key.

    Of messages at the same time, the smallest ``source_folder`` counts. A
    missing sender or key equals only another missing one.

    Whoever replies, the parent is among at most five latest messages, so a
    thread can be cut into hours: each hour leaves its five, they are carried
    forward over the hours, and every hour then answers its own replies. A
    subject that much of the mail shares is spread over as many tasks as it
    has hours. The few columns needed are written to the shared folder first,
    because they are read twice.
    """
    at = epoch_seconds(F.col("date"))
    is_reply = F.coalesce(ascii_lower(F.col("subject")).rlike(r"^\s*re:"), F.lit(False))
    threaded = with_thread(emails).where("date is not null").select(
        "thread", F.floor(at / 3600).alias("hour"), at.cast("long").alias("at"), "source_folder", "sender", "message_id", is_reply.alias("is_reply")
    )
    messages = materialize(threaded, f"{run_dir(emails.sparkSession, 'reply_latency')}/messages")
    ends = _by_hour(_hour_ends, _MESSAGE, messages, "thread", "hour")
    starts = _by_hour(_hour_starts, _MESSAGE, ends, "thread")
    return _by_hour(_answered, _REPLY, messages.unionByName(starts), "thread", "hour")


def quoted_blocks(emails: DataFrame, **lines: str) -> DataFrame:
    """``source_folder, depth, block`` of every message quoted in a chain message, and the first line named by each of ``lines``."""
    marker = r"\Q" + CHAIN_MARKER + r"\E"
    blocks = F.slice(F.split(F.col("body"), marker, -1), 2, 1 << 30)

    def field(block: Column, name: str) -> Column:
        lines = F.transform(F.split(block, "\n", -1), lambda s: F.regexp_replace(s, "\r", ""))
        first = F.get(F.filter(lines, lambda s: s.startswith(name + ":")), 0)
        value = F.btrim(F.substring(first, len(name) + 2, 1 << 30), F.lit(" \t"))
        return F.nullif(value, F.lit(""))

    return (
        emails.where(F.col("is_chain"))
        .select("source_folder", F.posexplode(blocks).alias("pos", "block"))
        .select(
            "source_folder",
            (F.col("pos") + 1).cast("int").alias("depth"),
            "block",
            *[field(F.col("block"), name).alias(column) for column, name in lines.items()],
        )
    )


def quoted_messages(emails: DataFrame) -> DataFrame:
    """One row per quoted block of every chain message."""
    blocks = quoted_blocks(emails, quoted_from="From", quoted_subject="Subject")
    return blocks.withColumn("block_chars", F.length("block").cast("int")).drop("block")


def dedupe_mailbox_copies(emails: DataFrame) -> DataFrame:
    """One row per message key: the copy with the smallest source_folder, plus copies.

    ``min`` over a struct led by ``source_folder`` combines map-side, so a
    key filed in a huge number of mailboxes still ships one row per task.
    """
    others = [c for c in EMAIL_COLUMNS if c not in ("message_id", "source_folder")]
    first = F.min(F.struct("source_folder", *others)).alias("w")
    return (
        emails.groupBy("message_id")
        .agg(first, F.count("*").alias("copies"))
        .select(*[F.col("message_id")] + [F.col(f"w.{c}").alias(c) for c in EMAIL_COLUMNS if c != "message_id"] + ["copies"])
        .select(*EMAIL_COLUMNS, "copies")
    )
