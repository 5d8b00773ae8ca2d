"""Every version that a message ever had, each with the time in which it was the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyard.operators.messages import parsed_messages
from mailyard.schemas import EMAIL_COLUMNS
from mailyard.sources.mailbox import is_message_path


def emails_history(versions: DataFrame) -> DataFrame:
    """The emails columns with ``valid_from``, ``valid_to`` and ``altered``, one row per period in which they stayed the same.

    ``versions`` has ``path, at, content`` of every delivery of a file, in any
    order and with repeats; NULL content means that the file was removed. Of
    several deliveries of one path at one time, the greatest content counts. A
    removed or rejected version ends the period before it and begins none.
    ``valid_to`` is NULL for what is still current. ``altered`` names the columns
    that differ from the period that ended at ``valid_from``.

    Files are shuffled by path once, before they are parsed; everything after
    that stays in place.
    """
    contents = (
        versions.where(is_message_path(F.col("path")))
        .repartition("path")
        .groupBy("path", "at")
        .agg(F.coalesce(F.max("content"), F.lit(b"")).alias("content"))  # an empty file is rejected, like a removed one
    )
    in_time = Window.partitionBy("path").orderBy("at")
    current = F.when(F.col("reject_reason").isNull(), F.struct(*EMAIL_COLUMNS))
    changes = (
        parsed_messages(contents)
        .select("path", "at", current.alias("email"))
        .withColumn("before", F.lag("email").over(in_time))
        .where(~F.col("email").eqNullSafe(F.col("before")))
    )
    differs = [F.when(~F.col(f"email.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in EMAIL_COLUMNS]
    periods = changes.select(
        "email",
        F.col("at").alias("valid_from"),
        F.lead("at").over(in_time).alias("valid_to"),
        F.when(F.col("before").isNotNull(), F.concat_ws(",", *differs)).alias("altered"),
    )
    return periods.where("email is not null").select("email.*", "valid_from", "valid_to", "altered")


def as_of(history: DataFrame, time: str) -> DataFrame:
    """The emails table as it was at ``time``, such as ``2002-01-31 12:00:00``."""
    at = F.lit(time).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*EMAIL_COLUMNS)
