"""Readers and iterative jobs on awkward input. All content is made up for the tests."""

import gzip
import io
import tarfile

import pytest
from pyspark.sql import functions as F

from mailyard.functions.dates import epoch_seconds, utc_date
from mailyard.operators import legacy, sketches
from mailyard.sources.archives import check_archive
from mailyard.sources.interchange import export_users


def test_csv_records_lose_nothing():
    long = "b" * 1_000_000
    text = f'a,"{long}\r\nmore ""x""",c\r\nlone\rCR,and\nLF,mid"quote\r\n\r\nopen,"never closed\r\n,end'
    records = list(legacy.split_records(text))
    assert "\r\n".join(raw for raw, _ in records) == text
    assert [fields for _, fields in records] == [
        ["a", f'{long}\r\nmore "x"', "c"],
        ["lone\rCR", "and\nLF", 'mid"quote'],
        [None],
        ["open", "never closed\r\n,end"],
    ]


def test_interchange_keeps_line_breaks(spark, scratch):
    rows = [("a@corp.example", "first\r\nsecond", True), ("b@corp.example", "x\ry\nz", False)]
    users = spark.createDataFrame(rows, "email_address string, user_name string, is_employee boolean").coalesce(1)
    assert sorted(map(tuple, export_users(users, f"{scratch}/users").collect())) == rows


def test_an_archive_damaged_in_the_middle_gives_nothing():
    raw = io.BytesIO()
    with tarfile.open(fileobj=raw, mode="w") as tar:
        for i in range(5):
            info = tarfile.TarInfo(f"maildir/lee-a/inbox/{i}.")
            info.size = 600
            tar.addfile(info, io.BytesIO(b"x" * 600))
    data = bytearray(raw.getvalue())
    assert check_archive(gzip.compress(bytes(data)))[:2] == (True, 5)
    data[2 * 1536 : 2 * 1536 + 512] = b"\x55" * 512
    readable, _, files = check_archive(gzip.compress(bytes(data)))
    assert not readable and files == 0


def test_dates_outside_the_clock_and_the_session_zone(spark):
    rows = [("1 Apr 2001 02:30:00",), ("1 Apr 2001 27:75:99",), ("0 Apr 2001 10:00",), ("99 Apr 2001 10:00",), ("31 Feb 2001 10:00",)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        frame = spark.createDataFrame(rows, "h string").select(utc_date(F.col("h")).alias("d"))
        found = frame.select(F.col("d").cast("string"), epoch_seconds(F.col("d"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(found[0]) == ("2001-04-01 02:30:00", 986092200)
    assert [r[0] for r in found[1:]] == [None, None, None, "2001-03-03 10:00:00"]


def test_distinct_correspondents_within_five_percent(spark):
    edges = spark.range(30_000).select(
        F.when(F.col("id") < 20_000, "a").otherwise("b").alias("sender"), (F.col("id") % 15_000).cast("string").alias("recipient")
    )
    found = {r.sender: r.estimated_recipients for r in sketches.approx_distinct_correspondents(edges).collect()}
    assert abs(found["a"] / 15_000 - 1) < 0.05 and abs(found["b"] / 10_000 - 1) < 0.05
