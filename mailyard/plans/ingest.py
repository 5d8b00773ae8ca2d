"""The ingest plan shared by every job: tree → message files → parse.

Archive deliveries take the same parse after their members are expanded;
an archive that does not read to its end becomes one reject named after it.

``Ingest`` derives each stage lazily from the raw tables. A job that reads
the parse in several branches calls ``written`` with the columns it needs, so
that the tree is read and parsed once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.operators import directory as U
from mailyard.operators import messages as M
from mailyard.schemas import DEFAULT_DOMAIN, EMAIL_COLUMNS, EMAILS
from mailyard.session import materialize, run_dir
from mailyard.sources import archives as A
from mailyard.sources import mailbox as S
from mailyard.tables import MailTables


# Reject reason of an archive that does not read to its end.
CORRUPT_ARCHIVE = "corrupt_archive"


class Ingest:
    """Lazily derived stages of one delivery's mailbox tree."""

    def __init__(self, spark: SparkSession, root: str, domain: str = DEFAULT_DOMAIN):
        self.spark = spark
        self.tables = MailTables(spark, root)
        self.domain = domain

    def written(self, job: str, *unused: str) -> "Ingest":
        """Write the accepted and rejected messages once for a job that reads them in several branches.

        Without this, each branch of a plan (emails, users, landing users)
        scans and parses the files again. Columns that the job has no use for,
        such as ``body``, are named in ``unused``: they are neither parsed nor
        written, and read as NULL. Call before any derived stage is used.
        """
        emails = self.parsed.select("path", "reject_reason", *[c for c in EMAIL_COLUMNS if c not in unused])
        written = materialize(emails, f"{run_dir(self.spark, job)}/parsed")
        types = {f.name: f.dataType for f in EMAILS}
        self.parsed = written.withColumns({c: F.lit(None).cast(types[c]) for c in unused})
        return self

    @cached_property
    def message_files(self) -> DataFrame:
        """``path, modified, length, content`` of every current message file."""
        return S.scan_mailbox_sized(self.tables.mail_files)

    @cached_property
    def files(self) -> DataFrame:
        return self.message_files.select("path", "content")

    @cached_property
    def parsed(self) -> DataFrame:
        return M.parsed_messages(self.files)

    @cached_property
    def emails(self) -> DataFrame:
        return M.accepted(self.parsed)

    @cached_property
    def rejects(self) -> DataFrame:
        return M.rejects(self.parsed)

    @cached_property
    def landing_users(self) -> DataFrame:
        """Landing users with their message: ``source_folder`` + 3 columns."""
        return U.message_users(self.emails, self.domain)

    @cached_property
    def users(self) -> DataFrame:
        return U.users_table(self.landing_users)

    @cached_property
    def archive_members(self) -> DataFrame:
        """Message files of readable archives, plus one row per unreadable one."""
        return A.archive_members(self.tables.mail_archives)

    @cached_property
    def archive_files(self) -> DataFrame:
        """``path, content`` of every message file of a readable archive."""
        return self.archive_members.where("readable").select("path", "content")

    @cached_property
    def archive_parsed(self) -> DataFrame:
        return M.parsed_messages(self.archive_files)

    @cached_property
    def archive_emails(self) -> DataFrame:
        return M.accepted(self.archive_parsed)

    @cached_property
    def corrupt_archives(self) -> DataFrame:
        """``path, reason`` rows naming each archive that cannot be read."""
        return self.archive_members.where(~F.col("readable")).select(
            F.col("archive_name").alias("path"), F.lit(CORRUPT_ARCHIVE).alias("reason")
        )

    @cached_property
    def archive_landing_users(self) -> DataFrame:
        return U.message_users(self.archive_emails, self.domain)
