"""Headerless CSV interchange files, written and read by Spark's CSV source.

The dialect: ISO-8859-1, comma, '"' quoting only where a field needs it,
quotes doubled, LF record ends, NULL as an empty field, booleans
``true``/``false``, timestamps ``yyyy-MM-dd HH:mm:ss``, nothing trimmed.
Multi-line bodies stay whole because quoted fields may hold line breaks and
files are read with ``multiLine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.schemas import EMAILS, USERS

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DIALECT = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "ISO-8859-1",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless interchange CSV files below ``path``."""
    df.write.mode("errorifexists").options(**_DIALECT, lineSep="\n").csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read interchange CSV files with an explicit schema, never inferred."""
    return spark.read.options(**_DIALECT, multiLine="true", lineSep="\n", mode="FAILFAST").schema(schema).csv(path)


def export_emails(emails: DataFrame, path: str) -> DataFrame:
    """Write the emails table and return what reads back."""
    write_csv(emails.select(*EMAILS.fieldNames()), path)
    return read_csv(emails.sparkSession, path, EMAILS)


def export_users(users: DataFrame, path: str) -> DataFrame:
    """Write landing users (three columns, repeats kept) and return what reads back."""
    write_csv(users.select(*USERS.fieldNames()), path)
    return read_csv(users.sparkSession, path, USERS)


def rows_loaded_back(df: DataFrame, back: DataFrame) -> int | None:
    """How many rows ``back`` has if they are the rows of ``df``, repeats included; None if any row differs.

    Empty strings of ``df`` count as NULL, which is how they load. Both tables
    are read once. Message bodies are compared by their SHA-256 digest, so that
    they need not be shuffled.
    """

    def compared(rows: DataFrame, copies: int) -> DataFrame:
        texts = {c: F.when(F.col(c) != "", F.col(c)) for c, t in rows.dtypes if t == "string"}
        if "body" in texts:
            texts["body"] = F.sha2(texts["body"], 256)
        return rows.withColumns(texts).withColumn("_copies", F.lit(copies))

    both = compared(df, -1).unionByName(compared(back, 1))
    alike = both.groupBy(*df.columns).agg(F.sum("_copies").alias("_more"), F.count_if(F.col("_copies") > 0).alias("_loaded"))
    found = alike.agg(F.count_if(F.col("_more") != 0).alias("differing"), F.coalesce(F.sum("_loaded"), F.lit(0)).alias("loaded")).first()
    return None if found.differing else found.loaded
