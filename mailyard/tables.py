"""Access to the raw input tables of a mail-archive delivery.

A delivery folder holds one Parquet table per input: ``mail_files`` (files
landed in the mailbox tree), ``mail_archives`` (compressed deliveries),
``legacy_exports`` (CSV files of an earlier run), ``staff_roster``,
``mailing_lists`` and ``identity_labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class MailTables:
    """Lazy readers for the input tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @property
    def mail_files(self) -> DataFrame:
        return self.table("mail_files")

    @property
    def mail_archives(self) -> DataFrame:
        return self.table("mail_archives")

    @property
    def legacy_exports(self) -> DataFrame:
        return self.table("legacy_exports")

    @property
    def staff_roster(self) -> DataFrame:
        return self.table("staff_roster")

    @property
    def mailing_lists(self) -> DataFrame:
        return self.table("mailing_lists")

    @property
    def identity_labels(self) -> DataFrame:
        return self.table("identity_labels")
