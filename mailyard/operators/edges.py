"""The sender-to-recipient edge table and the reports built on it.

Every To, Cc and Bcc token becomes one edge, untruncated (unlike the
directory's pairing with display names). Edges are generated inside each
message row (split, strip, filter, explode), so building them never
shuffles; the reports then aggregate by address or pair with map-side
partial aggregation, which absorbs hot senders before any exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.functions.text import strip
from mailyard.operators.common import distinct_count

ROLES = [("to", "recipients"), ("cc", "copied_recipients"), ("bcc", "blind_copied_recipients")]


def _tokens(c: Column) -> Column:
    return F.filter(F.transform(F.split(F.coalesce(c, F.lit("")), ","), strip), lambda t: t != F.lit(""))


def recipient_array() -> Column:
    """Array of ``struct(role, position, recipient)`` for one message row."""
    def tagger(role: str):
        def tag(t: Column, i: Column) -> Column:
            return F.struct(F.lit(role).alias("role"), (i + 1).cast("int").alias("position"), t.alias("recipient"))

        return tag

    return F.concat(*[F.transform(_tokens(F.col(col)), tagger(role)) for role, col in ROLES])


def recipient_edges(emails: DataFrame) -> DataFrame:
    """One row per recipient token: ``source_folder, role, position, sender, recipient, date``."""
    return emails.select(
        "source_folder", strip(F.col("sender")).alias("sender"), "date", F.explode(recipient_array()).alias("e")
    ).select(
        "source_folder",
        F.col("e.role").alias("role"),
        F.col("e.position").alias("position"),
        "sender",
        F.col("e.recipient").alias("recipient"),
        "date",
    )


def correspondent_degrees(edges: DataFrame) -> DataFrame:
    """Weighted in- and out-degree of every address in the edge graph.

    Each distinct count is de-duplicated on (address, value) before counting,
    so an address in a large share of all edges stays spread over tasks.
    """
    senders = edges.where(F.col("sender").isNotNull()).withColumnRenamed("sender", "address")
    recipients = edges.withColumnRenamed("recipient", "address")
    parts = [
        distinct_count(senders, ["address"], "recipient", "out_degree"),
        distinct_count(senders, ["address"], "source_folder", "out_messages"),
        distinct_count(recipients, ["address"], "sender", "in_degree"),
        distinct_count(recipients, ["address"], "source_folder", "in_messages"),
        senders.groupBy("address").agg(F.count_if(F.col("address") == F.col("recipient")).alias("self_edges")),
    ]
    nodes = senders.select("address").unionByName(recipients.select("address")).distinct()
    out = nodes
    for part in parts:
        out = out.join(part, "address", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "address",
        *[F.coalesce(c, zero).alias(c) for c in ["out_degree", "out_messages", "in_degree", "in_messages", "self_edges"]],
    )


def pair_weights(edges: DataFrame) -> DataFrame:
    """``sender, recipient, messages``: distinct messages per directed pair, self-edges dropped."""
    kept = edges.where(F.col("sender").isNotNull() & (F.col("sender") != F.col("recipient")))
    return distinct_count(kept, ["sender", "recipient"], "source_folder", "messages")


def mutual_correspondents(edges: DataFrame) -> DataFrame:
    """Unordered pairs that wrote to each other, with counts both ways."""
    w = pair_weights(edges)
    a = w.where(F.col("sender") < F.col("recipient")).select(
        F.col("sender").alias("address_a"), F.col("recipient").alias("address_b"), F.col("messages").alias("a_to_b")
    )
    b = w.where(F.col("sender") > F.col("recipient")).select(
        F.col("recipient").alias("address_a"), F.col("sender").alias("address_b"), F.col("messages").alias("b_to_a")
    )
    return a.join(b, ["address_a", "address_b"])


def top_recipients(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` addresses that received the most messages, ties by address."""
    return (
        distinct_count(edges, ["recipient"], "source_folder", "messages_received")
        .orderBy(F.desc("messages_received"), F.asc("recipient"))
        .limit(k)
    )


def recipient_count_distribution(emails: DataFrame) -> DataFrame:
    """How many messages address 0, 1, 2, … recipients across all roles."""
    return (
        emails.select(F.size(recipient_array()).cast("long").alias("recipients"))
        .groupBy("recipients")
        .agg(F.count("*").alias("messages"))
    )


def _month(c: str) -> Column:
    return F.trunc(F.col(c).cast("date"), "month")


def first_contact_month(edges: DataFrame) -> DataFrame:
    """Per month: sender-recipient pairs first in contact, and new senders."""
    pairs = (
        edges.where(F.col("sender").isNotNull() & (F.col("sender") != F.col("recipient")))
        .groupBy("sender", "recipient")
        .agg(F.min("date").alias("first"))
    )
    new_pairs = pairs.groupBy(_month("first").alias("month")).agg(F.count("*").alias("new_pairs"))
    senders = pairs.groupBy("sender").agg(F.min("first").alias("first"))
    new_senders = senders.groupBy(_month("first").alias("month")).agg(F.count("*").alias("new_senders"))
    return new_pairs.join(new_senders, "month", "left").select(
        "month", "new_pairs", F.coalesce("new_senders", F.lit(0).cast("long")).alias("new_senders")
    )


def monthly_sender_activity(emails: DataFrame) -> DataFrame:
    """Per exact sender and month: messages, distinct recipients, forwards."""
    keyed = emails.select("sender", _month("date").alias("month"), "is_forwarded", recipient_array().alias("r"))
    counts = keyed.groupBy("sender", "month").agg(
        F.count("*").alias("messages"), F.count_if(F.col("is_forwarded")).alias("forwards")
    )
    reached = distinct_count(
        keyed.select("sender", "month", F.explode("r.recipient").alias("recipient")),
        ["sender", "month"],
        "recipient",
        "recipients",
    )
    cond = counts["sender"].eqNullSafe(reached["sender"]) & (counts["month"] == reached["month"])
    return counts.join(reached, cond, "left").select(
        counts["sender"],
        counts["month"],
        "messages",
        F.coalesce("recipients", F.lit(0).cast("long")).alias("recipients"),
        "forwards",
    )
