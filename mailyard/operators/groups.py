"""Groups of people whom messages address together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.operators.edges import recipient_array
from mailyard.operators.graph import _checkpoint

SMALLEST = 3


def _common_groups(lists: DataFrame, least: int) -> DataFrame:
    """``members, size, messages`` of every group that at least ``least`` messages address.

    ``lists`` has ``people`` and the number of ``messages`` sent to exactly
    these. A group is known by the lists that hold it: two sets of people held
    by the same lists belong to one group, which has everybody common to them.
    Each round adds one person to every group found in the round before and
    keeps what is held by a new set of lists.
    """
    heard = lists.select("messages", F.explode("people").alias("person")).groupBy("person").agg(F.sum("messages").alias("heard"))
    often = heard.where(F.col("heard") >= least).select("person")
    # Without people who are addressed too rarely, many lists become equal.
    shorter = (
        lists.select("list", "messages", F.explode("people").alias("person"))
        .join(often, "person")
        .groupBy("list", "messages")
        .agg(F.array_sort(F.collect_list("person")).alias("people"))
        .groupBy("people")
        .agg(F.sum("messages").alias("messages"))
        .where(F.size("people") >= SMALLEST)
    )
    shorter = _checkpoint(shorter.withColumn("list", F.monotonically_increasing_id()))
    held = shorter.select("list", "messages", F.explode("people").alias("person"))
    mark = F.struct(F.sum("messages").alias("n"), F.bit_xor(F.xxhash64("list")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "list")).alias("y"))
    everything = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    groups = shorter.select(everything.alias("group"), "list")
    seen, found = None, []
    while True:
        wider = _checkpoint(groups.join(held, "list").groupBy("group", "person").agg(mark.alias("mark")).where(F.col("mark.n") >= least))
        members = wider.where(F.col("mark") == F.col("group")).groupBy("group").agg(F.array_sort(F.collect_list("person")).alias("people"))
        found.append(members.where(F.size("people") >= SMALLEST))
        new = wider.where(F.col("mark") != F.col("group")).groupBy("mark").agg(F.min(F.struct("group", "person")).alias("origin"))
        new = _checkpoint(new if seen is None else new.join(seen, "mark", "left_anti"))
        if new.isEmpty():
            break
        seen = new.select("mark") if seen is None else seen.unionByName(new.select("mark"))
        origin = new.select("mark", "origin.group", "origin.person")
        groups = _checkpoint(groups.join(held, "list").join(origin, ["group", "person"]).select(F.col("mark").alias("group"), "list"))
    everyone = found[0]
    for part in found[1:]:
        everyone = everyone.unionByName(part)
    return everyone.select(F.array_join("people", ",").alias("members"), F.size("people").alias("size"), F.col("group.n").alias("messages"))


def recipient_groups(messages: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` groups of three or more people that most messages address together: ``members, size, messages``.

    Nobody can be added to a group without losing one of its messages, of which
    there are at least two. ``messages`` has one row per message. The search
    starts among the people addressed most and widens until ``k`` groups are
    found, so people who can't be in one of them are never combined.
    """
    people = F.array_sort(F.array_distinct(recipient_array()["recipient"]))
    lists = messages.select(people.alias("people")).where(F.size("people") >= SMALLEST).groupBy("people").agg(F.count("*").alias("messages"))
    lists = _checkpoint(lists.withColumn("list", F.monotonically_increasing_id()))
    heard = lists.select("messages", F.explode("people").alias("person")).groupBy("person").agg(F.sum("messages").alias("heard"))
    top = heard.orderBy(F.desc("heard")).limit(SMALLEST).agg(F.min("heard")).first()[0] or 0
    least = max(2, top // 2)
    while True:
        found = _checkpoint(_common_groups(lists, least))
        if least == 2 or found.count() >= k:
            return found.orderBy(F.desc("messages"), F.desc("size"), "members").limit(k)
        least = max(2, least // 2)
