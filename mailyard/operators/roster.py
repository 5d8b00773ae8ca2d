"""Joins with HR data: the staff roster and distribution-list membership."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.functions.dates import utc_wall
from mailyard.functions.text import strip
from mailyard.operators.common import side_by_side
from mailyard.operators.reports import employee_estimate
from mailyard.schemas import DEFAULT_DOMAIN

# Lookup tables below this many rows are broadcast to every task;
# larger ones take a shuffle join instead.
BROADCAST_ROWS = 2_000_000


def norm(c: Column) -> Column:
    """Addresses compare trimmed and lower-cased."""
    return F.lower(strip(c))


def small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting proves it small."""
    return F.broadcast(df) if df.count() <= max_rows else df


def _checkpoint(df: DataFrame) -> DataFrame:
    from mailyard.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sender_department_asof(emails: DataFrame, roster: DataFrame) -> DataFrame:
    """Each message with the department its sender had when it was sent."""
    staff = small(
        roster.select(
            norm(F.col("email_address")).alias("_addr"),
            "staff_id",
            "department",
            "valid_from",
            "valid_to",
        ).distinct()
    )
    msgs = emails.select("source_folder", "sender", "date", F.lower(strip(F.col("sender"))).alias("_addr"))
    hit = (utc_wall(F.col("valid_from")) <= F.col("date")) & (
        F.col("valid_to").isNull() | (F.col("date") < utc_wall(F.col("valid_to")))
    )
    matched = msgs.join(staff, (msgs["_addr"] == staff["_addr"]) & hit, "left")
    best = F.max_by(
        F.struct("staff_id", "department"),
        F.struct(F.col("valid_from"), (-F.col("staff_id")).alias("s")),
    )
    return (
        matched.groupBy("source_folder", "sender", "date")
        .agg(best.alias("m"))
        .select("source_folder", "sender", "date", F.col("m.staff_id").alias("staff_id"), F.col("m.department").alias("department"))
    )


def _department(domain: str) -> Column:
    """The department of a :func:`sender_department_asof` row, or why it has none."""
    internal = F.contains(F.lower("sender"), F.lit(domain.lower()))
    return (
        F.when(F.col("staff_id").isNotNull(), F.coalesce("department", F.lit("unassigned")))
        .when(internal, F.lit("internal_unmatched"))
        .otherwise(F.lit("external"))
    )


def with_department(emails: DataFrame, roster: DataFrame, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """``emails`` with the ``department`` that the sender had when the message was sent.

    ``unassigned`` for staff without one, ``internal_unmatched`` for internal
    senders that the roster lacks, ``external`` for all others.
    """
    found = sender_department_asof(emails, roster).select("source_folder", _department(domain).alias("department"))
    return emails.join(found, "source_folder").select(*emails.columns, "department")


def emails_by_department(emails: DataFrame) -> DataFrame:
    """Messages, senders and dates per ``department``."""
    return emails.groupBy("department").agg(
        F.count("*").alias("emails"),
        F.count_distinct("sender").alias("senders"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def department_mail_flow(edges: DataFrame, roster: DataFrame, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Per month: which departments wrote to which, each person in the department of that time."""
    people = edges.select("source_folder", "date", F.explode(F.array("sender", "recipient")).alias("sender")).distinct()
    found = sender_department_asof(people, roster).select("source_folder", "sender", _department(domain).alias("department"))
    writers = found.select(F.col("source_folder").alias("_from"), F.col("sender").alias("_sender"), F.col("department").alias("from_department"))
    readers = found.withColumnsRenamed({"sender": "recipient", "department": "to_department"})
    return (
        edges.join(readers, ["source_folder", "recipient"])
        .join(writers, (F.col("source_folder") == F.col("_from")) & F.col("sender").eqNullSafe(F.col("_sender")))
        .groupBy(F.trunc("date", "month").alias("month"), "from_department", "to_department")
        .agg(
            F.count_distinct("source_folder").alias("messages"),
            F.count("*").alias("edges"),
            F.count_distinct("sender").alias("senders"),
            F.count_distinct("recipient").alias("recipients"),
        )
    )


def staff_without_mail(roster: DataFrame, users: DataFrame) -> DataFrame:
    """Current staff none of whose roster addresses is in the directory."""
    r = roster.distinct()
    addresses = r.select("staff_id", norm(F.col("email_address")).alias("addr")).distinct()
    directory = users.select(F.lower(F.col("email_address")).alias("addr")).distinct()
    matched = addresses.join(directory, "addr", "left_semi").select("staff_id").distinct()
    current = (
        r.where(F.col("valid_to").isNull())
        .select("staff_id", "full_name", norm(F.col("email_address")).alias("email_address"), "valid_from")
        .groupBy("staff_id")
        .agg(F.max_by(F.struct("full_name", "email_address"), F.struct("valid_from", "email_address")).alias("c"))
        .select("staff_id", "c.full_name", "c.email_address")
    )
    return current.join(matched, "staff_id", "left_anti")


def known_addresses(roster: DataFrame, lists: DataFrame) -> DataFrame:
    return (
        roster.select(norm(F.col("email_address")).alias("addr"))
        .unionByName(lists.select(norm(F.col("list_address")).alias("addr")))
        .unionByName(lists.select(norm(F.col("member_address")).alias("addr")))
        .distinct()
    )


def unknown_internal_addresses(landing: DataFrame, roster: DataFrame, lists: DataFrame) -> DataFrame:
    """Internal addresses in mail that neither roster nor lists know."""
    internal = landing.where(F.col("is_employee")).select(F.lower("email_address").alias("addr")).distinct()
    unknown = internal.join(known_addresses(roster, lists), "addr", "left_anti")
    usage = (
        landing.select(F.lower("email_address").alias("addr"), "user_name")
        .join(unknown, "addr", "left_semi")
        .groupBy("addr")
        .agg(F.count("*").alias("messages"), F.max("user_name").alias("any_name"))
    )
    return usage.select(F.col("addr").alias("email_address"), "messages", "any_name")


def _current_departments(roster: DataFrame) -> DataFrame:
    r = roster.distinct()
    current = (
        r.where(F.col("valid_to").isNull())
        .groupBy("staff_id")
        .agg(
            F.max_by(
                "department",
                F.struct("valid_from", F.col("department").isNotNull().alias("nn"), "department"),
            ).alias("department")
        )
    )
    staff = r.select("staff_id").distinct()
    return staff.join(current, "staff_id", "left")


def department_groups(users: DataFrame, roster: DataFrame) -> DataFrame:
    """Each directory row with its department group."""
    addr_staff = (
        roster.select(norm(F.col("email_address")).alias("addr"), "staff_id")
        .groupBy("addr")
        .agg(F.min("staff_id").alias("staff_id"))
    )
    staff = addr_staff.join(_current_departments(roster), "staff_id", "left")
    u = users.withColumn("addr", norm(F.col("email_address")))
    joined = u.join(small(staff), "addr", "left")
    group = (
        F.when(F.col("staff_id").isNotNull(), F.coalesce("department", F.lit("unassigned")))
        .when(F.col("is_employee"), F.lit("internal_unmatched"))
        .otherwise(F.lit("external"))
    )
    return joined.select("email_address", "user_name", "is_employee", group.alias("department"))


def users_by_department(grouped: DataFrame) -> DataFrame:
    return grouped.groupBy("department").agg(
        F.count("*").alias("users"), F.count("user_name").alias("named_users")
    )


def employee_estimate_without_lists(users: DataFrame, lists: DataFrame) -> DataFrame:
    """Headcount estimate after removing distribution-list addresses."""
    list_addrs = lists.select(norm(F.col("list_address")).alias("addr")).distinct()
    tagged = users.withColumn("addr", F.lower("email_address"))
    removed = tagged.join(list_addrs, "addr", "left_semi")
    kept = tagged.join(list_addrs, "addr", "left_anti").drop("addr")
    return side_by_side(
        removed.agg(F.count("*").alias("list_addresses_removed")),
        kept.agg(F.count_if(F.col("is_employee")).alias("internal_addresses")),
        employee_estimate(kept),
    )


def _active(d: Column) -> Column:
    """A membership row is active at ``d`` from joined_at until left_at."""
    return (utc_wall(F.col("joined_at")) <= d) & (
        F.col("left_at").isNull() | (d < utc_wall(F.col("left_at")))
    )


def _memberships(lists: DataFrame) -> DataFrame:
    return lists.select(
        norm(F.col("list_address")).alias("list"),
        norm(F.col("member_address")).alias("member"),
        "joined_at",
        "left_at",
    ).distinct()


def mailing_list_closure(lists: DataFrame, max_depth: int = 1000) -> DataFrame:
    """Every list's current individual members through nested lists.

    Breadth-first: each round joins the newest (list, member) pairs whose
    member is itself a list to that list's members, keeping only pairs not
    reached before; fewest hops wins. Rounds stop when nothing new appears.
    """
    every = _memberships(lists)
    m = every.where(F.col("left_at").isNull()).select("list", "member").distinct()
    list_names = every.select(F.col("list").alias("member")).distinct()
    reached = _checkpoint(m.withColumn("depth", F.lit(1)))
    frontier = reached
    depth = 1
    while depth < max_depth:
        nested = frontier.join(list_names, "member", "left_semi").select(F.col("list").alias("root"), F.col("member").alias("list"))
        nxt = (
            nested.join(m, "list")
            .select(F.col("root").alias("list"), "member")
            .distinct()
            .join(reached.select("list", "member"), ["list", "member"], "left_anti")
            .withColumn("depth", F.lit(depth + 1))
        )
        nxt = _checkpoint(nxt)
        if nxt.limit(1).count() == 0:
            break
        reached = _checkpoint(reached.unionByName(nxt))
        frontier = nxt
        depth += 1
    else:
        raise RuntimeError(f"lists nest deeper than {max_depth} levels")
    return reached.join(list_names, "member", "left_anti").select(
        F.col("list").alias("list_address"), F.col("member").alias("member_address"), F.col("depth").cast("int")
    )


def expand_mailing_lists(edges: DataFrame, lists: DataFrame, max_depth: int = 1000) -> DataFrame:
    """Members reached by mail sent to lists, as of each message's date."""
    m = _memberships(lists)
    list_names = m.select(F.col("list").alias("addr")).distinct()
    sent = (
        edges.select("source_folder", "date", norm(F.col("recipient")).alias("addr"))
        .join(list_names, "addr", "left_semi")
        .select("source_folder", "date", F.col("addr").alias("root"), F.col("addr").alias("list"))
        .distinct()
    )
    reached = None
    frontier = sent.withColumn("depth", F.lit(0))
    depth = 0
    while depth < max_depth:
        step = (
            frontier.join(m, "list")
            .where(_active(F.col("date")))
            .select("source_folder", "date", "root", F.col("member").alias("list"))
            .distinct()
            .withColumn("depth", F.lit(depth + 1))
        )
        if reached is not None:
            step = step.join(reached.select("source_folder", "root", "list"), ["source_folder", "root", "list"], "left_anti")
        step = _checkpoint(step)
        if step.limit(1).count() == 0:
            break
        reached = step if reached is None else _checkpoint(reached.unionByName(step))
        frontier = step.join(list_names.withColumnRenamed("addr", "list"), "list", "left_semi")
        depth += 1
    else:
        raise RuntimeError(f"lists nest deeper than {max_depth} levels")
    if reached is None:
        reached = frontier.limit(0)
    return reached.join(list_names.withColumnRenamed("addr", "list"), "list", "left_anti").select(
        "source_folder",
        F.col("root").alias("list_address"),
        F.col("list").alias("member_address"),
        F.col("depth").cast("int"),
    )
