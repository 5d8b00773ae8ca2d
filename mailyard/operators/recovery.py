"""Earlier messages, and the people in them, recovered from the quotes in later ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.functions.dates import epoch_seconds
from mailyard.functions.text import strip
from mailyard.operators.terms import body_terms
from mailyard.operators.threads import quoted_blocks, thread_key

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
_SENT = r"(?i)([a-z]{3})[a-z]*\.? +([0-9]{1,2}) +([0-9]{4}) +([0-9]{1,2}):([0-9]{2}) *([ap])m\b"
DAY = 24 * 3600


def sent_time(line: Column) -> Column:
    """The time in a quote's ``Sent`` line, such as ``Monday, May 14, 2001 4:39 PM``; NULL if it can't be read."""
    plain = F.regexp_replace(line, r"[,\s]+", " ")
    month, day, year, hour, minute, half = [F.regexp_extract(plain, _SENT, i) for i in range(1, 7)]
    number = F.array_position(F.array(*map(F.lit, MONTHS)), F.lower(month)).cast("int")
    clock = F.try_to_number(hour, F.lit("99")).cast("int")
    time = F.try_make_timestamp_ntz(
        *[x.cast("int") for x in (F.nullif(year, F.lit("")), number, F.nullif(day, F.lit("")))],
        clock % 12 + F.when(F.lower(half) == "p", 12).otherwise(0),
        F.nullif(minute, F.lit("")).cast("int"),
        F.lit(0),
    )
    return F.when(plain.rlike(_SENT) & (number > 0) & clock.between(1, 12), time)


def _terms(text: str) -> Column:
    return F.array_sort(F.array_distinct(body_terms(F.col(text))))


def recovered_messages(parsed: DataFrame) -> DataFrame:
    """One row for every message that chain messages quote, and whether the archive has it.

    ``parsed`` has the accepted messages with their X-From header (``x_from_h``).
    A quote names its sender and the minute it was sent, without a zone. The
    archive has the message if one in the same conversation was sent within a
    day of that time by somebody whose X-From holds every word of the name.

    Messages are first reduced to the earliest and latest time of each
    conversation, day and name. Those two decide for any time on the day before
    or after, so a busy conversation joins few rows.
    """
    blocks = quoted_blocks(parsed, quoted_from="From", quoted_to="To", sent="Sent", quoted_subject="Subject")
    quotes = (
        blocks.select(
            F.lower("quoted_from").alias("quoted_from"),
            sent_time(F.col("sent")).alias("sent_at"),
            F.nullif(thread_key(F.col("quoted_subject")), F.lit("")).alias("thread"),
            "quoted_to",
            "source_folder",
        )
        .where("quoted_from is not null and sent_at is not null")
        .groupBy("quoted_from", "sent_at", "thread")
        .agg(F.max("quoted_to").alias("quoted_to"), F.count("*").alias("quotes"), F.min("source_folder").alias("first_quoted_in"))
    )
    at = epoch_seconds(F.col("date"))
    sent = (
        parsed.where("x_from_h is not null")
        .select(thread_key(F.col("subject")).alias("thread"), at.alias("at"), F.floor(at / DAY).alias("day"), _terms("x_from_h").alias("names"))
        .where("thread != ''")
        .groupBy("thread", "day", "names")
        .agg(F.min("at").alias("earliest"), F.max("at").alias("latest"))
        .withColumn("name", F.explode(F.concat("names", F.array(F.lit("")))))
    )
    at = epoch_seconds(F.col("sent_at"))
    wanted = (
        quotes.where("thread is not null")
        .select("quoted_from", "sent_at", "thread", at.alias("sought"), _terms("quoted_from").alias("wanted"))
        .withColumn("name", F.coalesce(F.get("wanted", F.lit(0)), F.lit("")))
        .withColumn("day", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda step: F.floor(F.col("sought") / DAY) + step)))
    )
    near = (F.col("earliest") <= F.col("sought") + DAY) & (F.col("latest") >= F.col("sought") - DAY)
    named = F.size(F.array_except("wanted", "names")) == 0
    key = ["quoted_from", "sent_at", "thread"]
    found = wanted.join(sent, ["thread", "day", "name"]).where(near & named).select(*key).distinct().withColumn("archived", F.lit(True))
    return quotes.join(found, key, "left").select(*key, "quoted_to", "quotes", "first_quoted_in", F.coalesce("archived", F.lit(False)).alias("archived"))


def _person(name: Column) -> Column:
    """``ann lee`` for ``Lee, Ann <x@y>`` and ``Ann Lee [mailto:x@y]``; empty if no word is left."""
    return F.array_join(F.array_sort(F.array_distinct(body_terms(F.regexp_extract(name, r"^[^<\[]*", 0)))), " ")


def quoted_users(parsed: DataFrame) -> DataFrame:
    """People named in quoted messages, and the address each of them writes from, if the archive knows it.

    ``parsed`` has the accepted messages with their X-From header (``x_from_h``).
    Letter case, word order and punctuation of a name don't matter. Of several
    addresses, the one that most messages show beside the name counts.
    """
    names = F.concat(F.array(F.coalesce("quoted_from", F.lit(""))), F.split(F.coalesce("quoted_to", F.lit("")), ";"))
    named = (
        quoted_blocks(parsed, quoted_from="From", quoted_to="To")
        .select("source_folder", F.explode(F.array_distinct(F.transform(names, _person))).alias("person"))
        .where("person != ''")
        .groupBy("person")
        .agg(F.count("*").alias("mentions"), F.min("source_folder").alias("first_quoted_in"))
    )
    addresses = (
        parsed.select(_person(F.col("x_from_h")).alias("person"), strip(F.col("sender")).alias("address"))
        .where("person != '' and address != ''")
        .groupBy("person", "address")
        .agg(F.count("*").alias("n"))
        .groupBy("person")
        .agg(F.count("*").alias("addresses"), F.min(F.struct(-F.col("n"), "address")).alias("most"))
    )
    return named.join(addresses, "person", "left").select(
        "person", "mentions", "first_quoted_in", F.coalesce("addresses", F.lit(0).cast("long")).alias("addresses"), F.col("most.address").alias("email_address")
    )
