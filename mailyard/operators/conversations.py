"""Who takes part in conversations, who gets answers, and which mailboxes lack their copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.functions.text import null_if_empty, strip
from mailyard.operators.common import distinct_count
from mailyard.operators.edges import recipient_array
from mailyard.operators.threads import with_thread
from mailyard.session import materialize, run_dir

ANSWER_SECONDS = 24 * 3600
# Second path segment of the folders where mail programs file what the owner sent.
SENT_FOLDERS = ["sent", "_sent", "sent_items", "_sent_mail"]


def sender_response_rates(emails: DataFrame, replies: DataFrame, within: int = ANSWER_SECONDS) -> DataFrame:
    """Per sender: its messages, and the share of them answered ``within`` so many seconds.

    Copies of a message in several mailboxes count once; an answer to any of
    them answers the message. ``replies`` come from ``reply_latency``.
    """
    answered = replies.where(F.col("latency_seconds") <= within).select(F.col("parent_folder").alias("source_folder"))
    return (
        emails.where("sender is not null and message_id is not null")
        .select("sender", "message_id", "source_folder")
        .join(answered.distinct().withColumn("answered", F.lit(True)), "source_folder", "left")
        .groupBy("sender", "message_id")
        .agg(F.max("answered").alias("answered"))
        .groupBy("sender")
        .agg(F.count("*").alias("messages"), F.count("answered").alias("answered"))
        .withColumn("response_rate", F.col("answered") / F.col("messages"))
    )


def thread_participants(emails: DataFrame) -> DataFrame:
    """Every address of every conversation with the messages it sent and received in each role.

    An address named twice in one header of a message counts once there.
    """
    received = F.transform(recipient_array(), lambda r: F.struct(r.role.alias("role"), r.recipient.alias("address")))
    sender = F.struct(F.lit("from").alias("role"), null_if_empty(strip(F.col("sender"))).alias("address"))
    parts = with_thread(emails).select("thread", F.explode(F.array_distinct(F.array_append(received, sender))).alias("part"))
    role = F.col("part.role")
    return (
        parts.where("part.address is not null")
        .groupBy("thread", F.col("part.address").alias("address"))
        .agg(
            F.count_if(role == "from").alias("sent"),
            F.count_if(role == "to").alias("received_to"),
            F.count_if(role == "cc").alias("received_cc"),
            F.count_if(role == "bcc").alias("received_bcc"),
        )
    )


def _mailbox(folder: str = "source_folder") -> Column:
    return F.substring_index(folder, "/", 1)


def mailbox_owners(emails: DataFrame) -> DataFrame:
    """``mailbox, owner_address``: the commonest sender in the mailbox's folders of sent mail, the least on ties."""
    sent = emails.where(F.get(F.split("source_folder", "/"), 1).isin(SENT_FOLDERS))
    return (
        sent.select(_mailbox().alias("mailbox"), null_if_empty(F.lower(strip(F.col("sender")))).alias("owner_address"))
        .where("owner_address is not null")
        .groupBy("mailbox", "owner_address")
        .agg(F.count("*").alias("n"))
        .groupBy("mailbox")
        .agg(F.min(F.struct(-F.col("n"), "owner_address")).alias("first"))
        .select("mailbox", "first.owner_address")
    )


def missing_mailbox_copies(emails: DataFrame) -> DataFrame:
    """Messages that other mailboxes show an owner sent or received, but the owner's own mailbox lacks."""
    keyed = emails.where("message_id is not null")
    received = F.transform(recipient_array(), lambda r: F.struct(F.lower(r.recipient).alias("address"), F.lit(False).alias("as_sender")))
    sender = F.struct(F.lower(strip(F.col("sender"))).alias("address"), F.lit(True).alias("as_sender"))
    concerned = (
        keyed.select("message_id", F.explode(F.array_distinct(F.array_append(received, sender))).alias("part"))
        .groupBy("message_id", F.col("part.address").alias("owner_address"))
        .agg(F.max("part.as_sender").alias("as_sender"))
        .join(mailbox_owners(emails), "owner_address")
    )
    present = keyed.select(_mailbox().alias("mailbox"), "message_id").distinct()
    copies = keyed.groupBy("message_id").agg(F.count("*").alias("copies"), F.min("source_folder").alias("found_in"))
    return (
        concerned.join(present, ["mailbox", "message_id"], "left_anti")
        .join(copies, "message_id")
        .select("mailbox", "message_id", "owner_address", "as_sender", "copies", "found_in")
    )


def _roots(replies: DataFrame) -> DataFrame:
    """``source_folder, root_folder, depth, thread`` of every reply.

    Each round doubles the distance that every reply has climbed towards its
    root, so a chain of a million replies takes twenty rounds. Every round is
    written to the shared folder.
    """
    folder = run_dir(replies.sparkSession, "reply_trees")
    links = materialize(
        replies.select("source_folder", F.col("parent_folder").alias("root_folder"), F.lit(1).alias("depth"), "thread"), f"{folder}/0"
    )
    rounds, moved = 0, True
    while moved:
        rounds += 1
        above = links.select(F.col("source_folder").alias("root_folder"), F.col("root_folder").alias("_up"), F.col("depth").alias("_more"))
        climbed = links.join(above, "root_folder", "left").select(
            "source_folder",
            F.coalesce("_up", "root_folder").alias("root_folder"),
            (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"),
            "thread",
            F.col("_up").isNotNull().alias("_moved"),
        )
        written = materialize(climbed, f"{folder}/{rounds}")
        moved = not written.where("_moved").isEmpty()
        links = written.drop("_moved")
    return links


def reply_trees(emails: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per message that began an exchange, with the size and depth of the tree of replies below it."""
    answers = _roots(replies)
    starts = answers.groupBy("root_folder").agg(F.min("thread").alias("thread")).select(
        F.col("root_folder").alias("source_folder"), "root_folder", F.lit(0).alias("depth"), "thread"
    )
    members = answers.unionByName(starts).join(emails.select("source_folder", "sender", "date"), "source_folder")
    trees = members.groupBy("root_folder").agg(
        F.min("thread").alias("thread"),
        F.count("*").alias("messages"),
        F.max("depth").alias("depth"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return trees.join(distinct_count(members, ["root_folder"], "sender", "participants"), "root_folder", "left").select(
        "root_folder", "thread", "messages", F.coalesce("participants", F.lit(0).cast("long")).alias("participants"), "depth", "first_date", "last_date"
    )
