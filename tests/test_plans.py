import datetime as dt

import pytest

from conftest import mail_rows
from golden import GOLDEN
from mailyard.operators import messages as M
from mailyard.plans import jobs
from mailyard.sources.mailbox import current_files, scan_mailbox

UTC = dt.timezone.utc


def optimized(df) -> list[str]:
    return [line.strip() for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines()]


def written_mail(spark, scratch):
    mail_rows(spark, GOLDEN).write.parquet(f"{scratch}/mail")
    return spark.read.parquet(f"{scratch}/mail")


def test_reject_filter_stays_above_the_parse(spark, scratch):
    plan = optimized(M.accepted(M.parsed_messages(scan_mailbox(written_mail(spark, scratch)))))
    # Lines above in the tree string are nodes closer to the root.
    assert "Filter isnull(reject_reason" in plan[1]
    assert not any("Filter" in line and "regexp" in line for line in plan)


def test_senders_are_counted_without_decoding_bodies(spark, scratch):
    emails = M.accepted(M.parsed_messages(scan_mailbox(written_mail(spark, scratch))))
    whole = "\n".join(optimized(emails))
    senders = "\n".join(optimized(emails.groupBy("sender").count()))
    assert "unbase64" in whole and "Original Message" in whole
    assert "unbase64" not in senders and "Original Message" not in senders and "x-cc" not in senders


def test_content_is_read_once(spark, scratch):
    plan = optimized(scan_mailbox(written_mail(spark, scratch)))
    assert sum("Relation" in line and "content" in line for line in plan) == 1


def landings(spark):
    """Made-up files: landed once, twice, at one time with two contents, repeated exactly, and without a time."""
    t = [dt.datetime(2001, 1, day, tzinfo=UTC) for day in (1, 2, 3)]
    rows = [
        ("a/b/1", t[0], b"only"),
        ("a/b/2", t[0], b"zz old"), ("a/b/2", t[1], b"new"),
        ("a/b/3", t[1], b"less"), ("a/b/3", t[1], b"more"), ("a/b/3", t[0], b"zz old"),
        ("a/b/4", t[2], b"same"), ("a/b/4", t[2], b"same"),
        ("a/b/5", None, b"untimed"), ("a/b/5", t[0], b"timed"),
        ("a/b/6", None, b"x"), ("a/b/6", None, b"y"),
    ]
    return spark.createDataFrame([(p, m, len(c), bytearray(c)) for p, m, c in rows], "path string, modified timestamp, length long, content binary")


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_newest_version_of_every_path(spark, broadcast_bytes):
    found = current_files(landings(spark), broadcast_bytes).collect()
    assert sorted((r.path, bytes(r.content)) for r in found) == [
        ("a/b/1", b"only"), ("a/b/2", b"new"), ("a/b/3", b"more"), ("a/b/4", b"same"), ("a/b/5", b"timed"), ("a/b/6", b"y"),
    ]


def test_interchange_export_parses_the_files_once(spark, scratch, monkeypatch):
    mail_rows(spark, GOLDEN).write.parquet(f"{scratch}/mail_files.parquet")
    sources, write = [], jobs.materialize

    def noted(df, path, **options):
        sources.append(any("mail_files.parquet" in file for file in df.inputFiles()))
        return write(df, path, **options)

    monkeypatch.setattr(jobs, "materialize", noted)
    rows = {r.table_name: r.rows for r in jobs.export_interchange_csv(spark, scratch).collect()}
    assert sources == [True, False]
    monkeypatch.undo()
    assert rows == {"emails": jobs.emails_table(spark, scratch).count(), "users": jobs.message_users(spark, scratch).count()}
