"""Reports over the curated ``emails`` and ``users`` tables.

Global figures are single aggregations (partial per task, one final row).
Reports that join messages to the directory first reduce messages to one row
per sender, so the join carries at most one row per distinct sender and a
hot sender never skews it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.operators.common import side_by_side


def total_users(users: DataFrame) -> DataFrame:
    return users.agg(F.count("*").alias("total_email_address"))


def total_employees(users: DataFrame) -> DataFrame:
    return users.agg(F.count_if(F.col("is_employee")).alias("total_employees"))


def _duplicated_names(users: DataFrame) -> DataFrame:
    """Names carried by two or more internal addresses."""
    return (
        users.where(F.col("is_employee") & F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )


def duplicated_users(users: DataFrame) -> DataFrame:
    """Every user, internal or not, whose name is a duplicated internal name."""
    return (
        users.join(_duplicated_names(users).select("user_name"), "user_name", "left_semi")
        .select("email_address", "user_name", "is_employee")
        .orderBy("user_name")
    )


def duplicated_name_count(users: DataFrame) -> DataFrame:
    return _duplicated_names(users).agg(F.count("*").alias("duplicated_names"))


def employee_estimate(users: DataFrame) -> DataFrame:
    """Internal addresses minus one per duplicated internal name."""
    per_name = (
        users.where(F.col("is_employee"))
        .groupBy("user_name")
        .agg(F.count("*").alias("n"))
    )
    duplicated = (F.col("n") > 1) & F.col("user_name").isNotNull()
    return per_name.agg(
        F.coalesce(F.sum("n") - F.count_if(duplicated), F.lit(0)).cast("long").alias("estimated_employees")
    )


def total_emails(emails: DataFrame) -> DataFrame:
    return emails.agg(F.count("*").alias("total_emails_sent"))


def emails_per_sender(emails: DataFrame) -> DataFrame:
    """Messages per exact sender value; NULL senders form one group."""
    return emails.groupBy("sender").agg(F.count("*").alias("emails_per_sender"))


def top_senders(emails: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` busiest senders, ties by sender ascending (binary order)."""
    return (
        emails_per_sender(emails.where(F.col("sender").isNotNull()))
        .orderBy(F.desc("emails_per_sender"), F.asc("sender"))
        .limit(k)
    )


def chain_emails(emails: DataFrame) -> DataFrame:
    return emails.agg(F.count_if(F.col("is_chain")).alias("email_chains"))


def total_chain_depth(emails: DataFrame) -> DataFrame:
    """Summed chain depth over chain messages; NULL when there is none."""
    return emails.where(F.col("is_chain")).agg(
        F.sum("chain_count").cast("long").alias("all_chains")
    )


def forwarded_emails(emails: DataFrame) -> DataFrame:
    return emails.agg(F.count_if(F.col("is_forwarded")).alias("forwarded_emails"))


def forward_ratio(emails: DataFrame) -> DataFrame:
    return emails.agg(
        F.try_divide(F.count_if(F.col("is_forwarded")), F.count("*").cast("double")).alias("forward_ratio")
    )


def _sender_counts(emails: DataFrame) -> DataFrame:
    return emails.groupBy("sender").agg(F.count("*").alias("n"))


def employee_email_totals(emails: DataFrame, users: DataFrame) -> DataFrame:
    """Messages from internal senders beside all messages.

    ``total_emails`` is NULL when no internal sender sent anything, as the
    windowed count over an empty filtered set would be.
    """
    internal = users.where(F.col("is_employee")).select(F.col("email_address").alias("sender"))
    joined = _sender_counts(emails).join(
        internal.withColumn("internal", F.lit(True)), "sender", "left"
    )
    sent = F.coalesce(F.sum(F.when(F.col("internal"), F.col("n"))), F.lit(0)).cast("long")
    total = F.coalesce(F.sum("n"), F.lit(0)).cast("long")
    return joined.agg(sent.alias("employee_emails_sent"), total.alias("_total")).select(
        "employee_emails_sent",
        F.when(F.col("employee_emails_sent") > 0, F.col("_total")).alias("total_emails"),
    )


def percent_internal(totals: DataFrame) -> DataFrame:
    """Internal share in percent, unrounded, from employee email totals."""
    return totals.select(
        (F.try_divide(F.col("employee_emails_sent"), F.col("total_emails").cast("double")) * 100.0).alias(
            "percent_of_internal_emails"
        )
    )


def results_summary(emails: DataFrame, users: DataFrame) -> DataFrame:
    """The project's headline figures in one row."""
    top = top_senders(emails, 1).select(F.col("sender").alias("top_sender"))
    message_figures = emails.agg(
        F.count("*").alias("total_emails"),
        F.count_if(F.col("is_chain")).alias("email_chains"),
        F.sum(F.when(F.col("is_chain"), F.col("chain_count"))).cast("long").alias("all_chains"),
        F.count_if(F.col("is_forwarded")).alias("forwarded_emails"),
    )
    share = percent_internal(employee_email_totals(emails, users))
    row = side_by_side(total_users(users), employee_estimate(users), message_figures, share)
    # The top sender is absent when there are no messages; keep the row.
    top_row = F.broadcast(top.withColumn("_one_row", F.lit(1)))
    row = row.withColumn("_one_row", F.lit(1)).join(top_row, "_one_row", "left")
    return row.select(
        F.col("total_email_address").alias("total_users"),
        "estimated_employees",
        "total_emails",
        "top_sender",
        "email_chains",
        "all_chains",
        "forwarded_emails",
        "percent_of_internal_emails",
    )


def orphan_senders(emails: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct non-NULL senders without a directory entry of equal text."""
    senders = emails.where(F.col("sender").isNotNull()).select("sender").distinct()
    directory = users.select(F.col("email_address").alias("sender"))
    return senders.join(directory, "sender", "left_anti").agg(F.count("*").alias("orphan_senders"))


def _month(c: str = "date"):
    return F.trunc(F.col(c).cast("date"), "month")


def internal_share_by_month(emails: DataFrame, users: DataFrame) -> DataFrame:
    """Per sending month: messages, internal, forwards, chains and share."""
    per = emails.groupBy(_month().alias("month"), "sender").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("is_forwarded")).alias("f"),
        F.count_if(F.col("is_chain")).alias("c"),
    )
    internal = users.where(F.col("is_employee")).select(
        F.col("email_address").alias("sender"), F.lit(True).alias("internal")
    )
    return (
        per.join(internal, "sender", "left")
        .groupBy("month")
        .agg(
            F.sum("n").cast("long").alias("emails"),
            F.coalesce(F.sum(F.when(F.col("internal"), F.col("n"))), F.lit(0)).cast("long").alias("internal"),
            F.sum("f").cast("long").alias("forwards"),
            F.sum("c").cast("long").alias("chains"),
        )
        .withColumn("percent_internal", F.col("internal") / F.col("emails") * 100.0)
    )


def weekly_hour_profile(emails: DataFrame, domain: str) -> DataFrame:
    """Messages per ISO weekday and UTC hour, all 168 cells present."""
    cells = emails.sparkSession.range(0, 7 * 24).select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    counts = emails.groupBy(
        ((F.dayofweek("date") + 5) % 7 + 1).alias("weekday"),
        F.hour("date").alias("hour"),
    ).agg(
        F.count("*").alias("messages"),
        F.count_if(F.coalesce(F.lower("sender").contains(domain.lower()), F.lit(False))).alias(
            "internal_senders"
        ),
    )
    return (
        F.broadcast(cells)
        .join(counts, ["weekday", "hour"], "left")
        .select(
            "weekday",
            "hour",
            F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
            F.coalesce("internal_senders", F.lit(0)).cast("long").alias("internal_senders"),
        )
    )


def _owner(c: str):
    """The mailbox owner: the first segment of a tree path."""
    return F.substring_index(F.col(c), "/", 1)


def mailbox_summary(files: DataFrame, emails: DataFrame) -> DataFrame:
    """Per mailbox owner: files, accepted and rejected messages, senders, dates, bytes.

    ``files`` are message files with ``path`` and ``length``.
    """
    file_side = files.groupBy(_owner("path").alias("mailbox")).agg(
        F.count("*").alias("message_files"), F.sum("length").cast("long").alias("bytes")
    )
    mail_side = emails.groupBy(_owner("source_folder").alias("mailbox")).agg(
        F.count("*").alias("emails"),
        F.count_distinct("sender").alias("senders"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return file_side.join(mail_side, "mailbox", "left").select(
        "mailbox",
        "message_files",
        F.coalesce("emails", F.lit(0)).alias("emails"),
        (F.col("message_files") - F.coalesce("emails", F.lit(0))).alias("rejects"),
        F.coalesce("senders", F.lit(0)).alias("senders"),
        "first_date",
        "last_date",
        "bytes",
    )
