"""The three-layer warehouse: landing, source (curated) and dev (views).

Landing holds what an ingest produced, unchecked. Source is replaced from
landing only after the not-null and primary-key checks pass. Dev holds the
published views over source.

Promotion writes the new source tables to fresh versioned folders, then names
the new versions in the properties of the source database: one metadata
change for all tables. Last, the catalog tables are pointed at these versions.
A failure while writing leaves source exactly as it was; a stop between the
last steps is made good when the warehouse is next opened.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.operators import directory as U
from mailyard.operators import quality as Q
from mailyard.schemas import EMAILS, USERS
from mailyard.session import materialize

LANDING_REJECTS_DDL = "path STRING, reason STRING"

CHECKS_SCHEMA = "check_name string, column_name string, violations bigint"


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class LoadCheckError(RuntimeError):
    """Landing users or cleaned emails fail the load checks."""


@dataclass
class Warehouse:
    spark: SparkSession
    location: str
    prefix: str = "mail_"
    # The (emails, users) tables the dev views were last published over.
    published_tables: tuple | None = None

    @property
    def landing(self) -> str:
        return f"{self.prefix}landing"

    @property
    def source(self) -> str:
        return f"{self.prefix}source"

    @property
    def dev(self) -> str:
        return f"{self.prefix}dev"

    def create(self) -> "Warehouse":
        """Create the three layers and their tables if absent."""
        base = self.location.rstrip("/")
        for db in (self.landing, self.source, self.dev):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{base}/{db}'")
        for db in (self.landing, self.source):
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.emails ({_ddl(EMAILS)}) USING parquet")
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.users ({_ddl(USERS)}) USING parquet")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.landing}.rejects ({LANDING_REJECTS_DDL}) USING parquet"
        )
        self._point_at_versions()
        return self

    def _point_at_versions(self) -> None:
        """Point every source table at the version that the source database names."""
        described = self.spark.sql(f"DESCRIBE DATABASE EXTENDED {self.source}").where("info_name = 'Properties'").first()
        versions = re.findall(r"\((\w+)_version,\s*(\w+)\)", described.info_value if described else "")
        for name, version in versions:
            path = f"{self.location.rstrip('/')}/{self.source}/{name}_{version}"
            self.spark.sql(f"ALTER TABLE {self.source}.{name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(f"{self.source}.{name}")

    def add_origin_column(self) -> None:
        """Give source emails an ``origin`` column telling where each row came from."""
        if "origin" not in self.spark.table(f"{self.source}.emails").columns:
            self.spark.sql(f"ALTER TABLE {self.source}.emails ADD COLUMNS (origin STRING)")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(name)

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Replace a table's rows, binding columns by name to its layout."""
        cols = self.spark.table(table).columns
        df.select(*cols).write.mode("overwrite").insertInto(table)

    def land(self, emails: DataFrame, users: DataFrame, rejects: DataFrame | None = None) -> None:
        """Replace the landing layer with one ingest's output."""
        self.overwrite(emails, f"{self.landing}.emails")
        self.overwrite(users, f"{self.landing}.users")
        if rejects is not None:
            self.overwrite(rejects, f"{self.landing}.rejects")

    def replace_tables(self, tables: dict[str, DataFrame]) -> None:
        """Replace source tables together or not at all."""
        version = uuid.uuid4().hex
        for name, df in tables.items():
            columns = self.spark.table(f"{self.source}.{name}").columns
            missing = [F.lit(None).cast("string").alias(c) for c in columns if c not in df.columns]
            path = f"{self.location.rstrip('/')}/{self.source}/{name}_{version}"
            df.select("*", *missing).select(*columns).write.mode("errorifexists").parquet(path)
        properties = ", ".join(f"'{name}_version' = '{version}'" for name in tables)
        self.spark.sql(f"ALTER DATABASE {self.source} SET DBPROPERTIES ({properties})")
        self._point_at_versions()

    def check_and_promote(self, emails: DataFrame | None = None) -> tuple[DataFrame, bool]:
        """Run the load checks; if all pass, replace source from landing and publish the dev views.

        ``emails`` may stand in for the landing emails, such as those left after cleaning.
        """
        landed = self.table(f"{self.landing}.emails") if emails is None else emails
        users = self.table(f"{self.landing}.users")
        checks = self.spark.createDataFrame(load_checks(landed, users).collect(), CHECKS_SCHEMA)
        clean = checks.where(F.col("violations") > 0).isEmpty()
        if clean:
            self.replace_tables({"users": U.users_table(users), "emails": landed})
            self.publish_views()
        return checks, clean

    def clean_and_promote(self) -> DataFrame:
        """Promote the landing emails that pass the checks; the others go to the quarantine table.

        Returns ``layer, name, rows``. Raises :class:`LoadCheckError` if a
        check fails even so, which leaves source as it was.
        """
        base = f"{self.location.rstrip('/')}/cleaned/{uuid.uuid4().hex}"
        sorted_out = materialize(Q.quarantine_reasons(self.table(f"{self.landing}.emails")), base)
        quarantined = sorted_out.where("reason is not null")
        quarantined.write.mode("overwrite").saveAsTable(f"{self.landing}.quarantine")
        checks, promoted = self.check_and_promote(sorted_out.where("reason is null").drop("reason"))
        if not promoted:
            failed = checks.where("violations > 0").collect()
            raise LoadCheckError(", ".join(f"{r.check_name} {r.column_name}: {r.violations}" for r in failed))
        views = [("dev", name, self.table(f"{self.dev}.{name}")) for name in ("emails_per_sender", "total_emails_sent")]
        tables = [("source", name, df) for name, df in self.source_tables().items()]
        counts = [
            df.agg(F.count("*").alias("rows")).select(F.lit(layer).alias("layer"), F.lit(name).alias("name"), "rows")
            for layer, name, df in tables + views
        ]
        reasons = quarantined.groupBy(F.col("reason").alias("name")).agg(F.count("*").alias("rows"))
        return reduce(DataFrame.unionByName, counts, reasons.select(F.lit("quarantine").alias("layer"), "name", "rows"))

    def source_tables(self) -> dict[str, DataFrame]:
        return {name: self.table(f"{self.source}.{name}") for name in ("users", "emails")}

    def source_report(self, promoted: bool) -> DataFrame:
        """``table_name, promoted, rows`` for both source tables."""
        parts = [
            df.agg(F.count("*").alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(promoted).alias("promoted"), "rows"
            )
            for name, df in self.source_tables().items()
        ]
        return parts[0].unionByName(parts[1])

    def publish_views(self, emails: str | None = None, users: str | None = None) -> None:
        """Create or replace the two dev views, over source by default.

        ``emails`` and ``users`` may name other tables, such as
        ``parquet.`path``` for a table written by one job.
        """
        emails = emails or f"{self.source}.emails"
        users = users or f"{self.source}.users"
        self.spark.sql(
            f"""CREATE OR REPLACE VIEW {self.dev}.emails_per_sender AS
            SELECT sender, count(*) AS emails_per_sender
            FROM {emails} GROUP BY sender"""
        )
        self.spark.sql(
            f"""CREATE OR REPLACE VIEW {self.dev}.total_emails_sent AS
            SELECT employee_emails_sent,
                   CASE WHEN employee_emails_sent > 0 THEN all_emails END AS total_emails
            FROM (
              SELECT coalesce(sum(CASE WHEN u.is_employee THEN s.n END), 0) AS employee_emails_sent,
                     coalesce(sum(s.n), 0) AS all_emails
              FROM (SELECT sender, count(*) AS n FROM {emails} GROUP BY sender) s
              LEFT JOIN {users} u ON s.sender = u.email_address
            ) t"""
        )


def load_checks(emails: DataFrame, landing_users: DataFrame) -> DataFrame:
    """The load gate: not-null counts per required column and repeated keys.

    ``check_name, column_name, violations``; every count is 0 on clean data.
    """
    nulls = Q.check_not_null(emails, landing_users).select(
        F.lit("not_null").alias("check_name"), "column_name", "violations"
    )
    repeated = (
        emails.where(F.col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .agg(F.count("*").alias("violations"))
        .select(F.lit("primary_key").alias("check_name"), F.lit("message_id").alias("column_name"), "violations")
    )
    return nulls.unionByName(repeated)
