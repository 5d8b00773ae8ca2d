"""The user directory: addresses paired with display names.

Addresses of From, To, Cc and Bcc pair with the names of X-From, X-To, X-cc
and X-bcc by position, stopping at the shorter list. Within a message each
stripped address keeps one name; across messages the directory keeps the
greatest name per address.

Per-message work happens inside each row's arrays (split, zip, sort), so
building landing users needs no shuffle at all; only the directory itself
groups by address, with map-side partial aggregation absorbing hot
addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.functions.text import null_if_empty, strip
from mailyard.schemas import DEFAULT_DOMAIN

ROLES = [
    ("sender", "sender_name"),
    ("recipients", "recipient_names"),
    ("copied_recipients", "copied_names"),
    ("blind_copied_recipients", "blind_copied_names"),
]


def employee_flag(address: Column, domain: str = DEFAULT_DOMAIN) -> Column:
    """Internal when the lower-cased address contains the domain anywhere."""
    return F.coalesce(F.lower(address).contains(domain.lower()), F.lit(False))


def _role_pairs(addresses: Column, names: Column) -> Column:
    addrs = F.split(F.coalesce(addresses, F.lit("")), ",")
    nms = F.split(F.coalesce(names, F.lit("")), "[|]")
    zipped = F.zip_with(addrs, nms, lambda a, n: F.struct(a.alias("address"), n.alias("name")))
    # zip_with pads the shorter side with NULL; pairing stops there instead.
    return F.filter(
        zipped,
        lambda p: p["address"].isNotNull()
        & p["name"].isNotNull()
        & (strip(p["address"]) != F.lit("")),
    )


def _message_pairs() -> Column:
    return F.concat(*[_role_pairs(F.col(a), F.col(n)) for a, n in ROLES])


def address_name_pairs(emails: DataFrame) -> DataFrame:
    """One row per kept (address, name) pair, tokens unstripped.

    ``ordinal`` numbers a message's kept pairs from 1 in role order, then
    position.
    """
    return emails.select(
        "source_folder", F.posexplode(_message_pairs()).alias("pos", "pair")
    ).select(
        "source_folder",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("pair.address").alias("address"),
        F.col("pair.name").alias("name"),
    )


def _winners(pairs: Column) -> Column:
    """One pair per stripped address within a message.

    The winner is the last pair whose address token had whitespace to strip,
    else the first pair. Sorting by (address, -priority) puts each address's
    winner first, so a single pass keeps the first element of every run.
    """
    ranked = F.transform(
        pairs,
        lambda p, i: F.struct(
            strip(p["address"]).alias("address"),
            F.when(strip(p["address"]) != p["address"], -(i + 1))
            .otherwise(i + 1)
            .alias("rank"),
            p["name"].alias("name"),
        ),
    )
    ordered = F.array_sort(ranked)
    # Each element beside its predecessor's address (NULL for the first);
    # the sorted array is passed as an argument, never captured by a
    # lambda, so it is built once per row rather than once per element.
    previous = F.concat(F.array(F.lit(None).cast("string")), F.transform(ordered, lambda p: p["address"]))
    kept = F.zip_with(
        ordered,
        previous,
        lambda p, q: F.when(p.isNotNull() & (q.isNull() | (q != p["address"])), p),
    )
    return F.filter(kept, lambda p: p.isNotNull())


def message_users(emails: DataFrame, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Landing users: one row per message and stripped address."""
    return emails.select(
        "source_folder", F.explode(_winners(_message_pairs())).alias("w")
    ).select(
        "source_folder",
        F.col("w.address").alias("email_address"),
        null_if_empty(strip(F.col("w.name"))).alias("user_name"),
        employee_flag(F.col("w.address"), domain).alias("is_employee"),
    )


def employee_flags(landing: DataFrame, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """``email_address, is_employee`` per distinct landing address."""
    return (
        landing.select("email_address")
        .distinct()
        .select("email_address", employee_flag(F.col("email_address"), domain).alias("is_employee"))
    )


def _per_address(landing: DataFrame) -> DataFrame:
    return landing.groupBy("email_address").agg(
        F.max("user_name").alias("user_name"),
        F.bool_or("is_employee").alias("is_employee"),
    )


def users_table(landing: DataFrame) -> DataFrame:
    """Exactly one row per address: its greatest name and any-true flag.

    Equal to named users plus nameless users, computed as one aggregation.
    """
    return _per_address(landing)


def named_users(landing: DataFrame) -> DataFrame:
    """Addresses that ever had a name, with their greatest name."""
    return _per_address(landing).where(F.col("user_name").isNotNull())


def nameless_users(landing: DataFrame) -> DataFrame:
    """Addresses that never had a name in any message."""
    return _per_address(landing).where(F.col("user_name").isNull())


def name_conflicts(landing: DataFrame) -> DataFrame:
    """Addresses given two or more distinct names, with the kept name."""
    return (
        landing.groupBy("email_address")
        .agg(
            F.count_distinct("user_name").alias("distinct_names"),
            F.max("user_name").alias("chosen_name"),
            F.count("*").alias("messages"),
        )
        .where(F.col("distinct_names") >= 2)
    )


def _local_key(address: Column) -> Column:
    local = F.lower(F.regexp_replace(address, r"@[^@]*$", ""))
    return F.regexp_replace(local, r"[._-]", "")


def fuzzy_user_names(landing: DataFrame) -> DataFrame:
    """Pick per address the name closest to its local part.

    Candidates are the address's distinct non-NULL names, scored by edit
    distance between the local part (before the last '@', lower-cased,
    without '.', '_', '-') and the lower-cased name reduced to letters and
    digits. Ties go to the greatest name. The distinct (address, name) pairs
    are bounded by the landing rows, and both aggregations are partial, so
    a hot address costs one row per distinct name.
    """
    candidates = (
        landing.where(F.col("user_name").isNotNull())
        .select("email_address", "user_name")
        .distinct()
        .withColumn(
            "distance",
            F.levenshtein(
                _local_key(F.col("email_address")),
                F.regexp_replace(F.lower("user_name"), r"[^a-z0-9]", ""),
            ),
        )
    )
    best = candidates.groupBy("email_address").agg(
        F.max_by("user_name", F.struct((-F.col("distance")).alias("d"), "user_name")).alias("chosen_name"),
        F.min("distance").alias("distance"),
    )
    directory = _per_address(landing).select("email_address", F.col("user_name").alias("greatest_name"))
    return directory.join(best, "email_address", "left").select(
        "email_address", "chosen_name", F.col("distance").cast("int").alias("distance"), "greatest_name"
    )


def upsert_users(directory: DataFrame, landing: DataFrame) -> DataFrame:
    """Merge new landing users into an existing directory.

    Works on the directory rows plus the new rows only, never on the history
    the directory came from; merging the same delivery twice changes
    nothing because max and any-true are idempotent.
    """
    cols = ["email_address", "user_name", "is_employee"]
    return _per_address(directory.select(*cols).unionByName(landing.select(*cols)))
