import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from golden import GOLDEN
from mailyard.operators import messages as M
from mailyard.plans import jobs
from mailyard.sources.mailbox import scan_mailbox
from mailyard.streaming import mail_stream as W

UTC = dt.timezone.utc


def landed_rows():
    """Golden files landing over time, one re-landed with new content and one repeated."""
    rows = []
    t0 = dt.datetime(2001, 6, 1, tzinfo=UTC)
    for i, (path, text) in enumerate(sorted(GOLDEN.items())):
        data = text.encode("latin-1")
        rows.append((path, t0 + dt.timedelta(hours=i), data))
    first_path, first_text = sorted(GOLDEN.items())[0]
    changed = first_text.replace("Subject:", "Subject: Re:", 1).encode("latin-1")
    rows.append((first_path, t0 + dt.timedelta(days=40), changed))
    rows.append(rows[1])
    return rows


def write_part(folder, name, rows):
    table = pa.table(
        {
            "path": [r[0] for r in rows],
            "modified": pa.array([r[1] for r in rows], type=pa.timestamp("us", tz="UTC")),
            "length": [len(r[2]) for r in rows],
            "content": pa.array([r[2] for r in rows], type=pa.binary()),
        }
    )
    pq.write_table(table, f"{folder}/{name}")


@pytest.fixture()
def landing(scratch):
    root = f"{scratch}/delivery"
    os.makedirs(f"{root}/mail_files.parquet")
    return root


def batch_emails(spark, rows):
    df = spark.createDataFrame(
        [(p, m, len(c), bytearray(c)) for p, m, c in rows], "path string, modified timestamp, length bigint, content binary"
    )
    return M.emails_table(scan_mailbox(df))


def test_stream_ingest_resumes_without_loss_or_doubles(spark, scratch, landing):
    rows = landed_rows()
    half = len(rows) // 2
    write_part(f"{landing}/mail_files.parquet", "part-0.parquet", rows[:half])
    sink, checkpoint = f"{scratch}/sink", f"{scratch}/checkpoint"
    W.ingest_stream(W.mail_file_stream(spark, landing), sink, checkpoint)
    first = W.current_emails(spark, sink)
    assert first.count() == batch_emails(spark, rows[:half]).count()

    # Stopped; more files land; the same job resumes from its checkpoint.
    write_part(f"{landing}/mail_files.parquet", "part-1.parquet", rows[half:])
    W.ingest_stream(W.mail_file_stream(spark, landing), sink, checkpoint)
    final = W.current_emails(spark, sink)
    expected = batch_emails(spark, rows)
    assert final.exceptAll(expected).isEmpty() and expected.exceptAll(final).isEmpty()
    re_landed = final.where(F.col("source_folder") == rows[0][0]).first()
    assert re_landed.subject.startswith("Re:")


def test_stream_dedupe_keeps_first_arrival(spark, scratch, landing):
    rows = landed_rows()
    write_part(f"{landing}/mail_files.parquet", "part-0.parquet", rows[:3])
    write_part(f"{landing}/mail_files.parquet", "part-1.parquet", rows[3:])
    sink, checkpoint = f"{scratch}/dedupe", f"{scratch}/dedupe-checkpoint"
    W.dedupe_stream(W.mail_file_stream(spark, landing), sink, checkpoint)
    got = {r.message_id: r for r in W.first_arrivals_table(spark, sink).collect()}
    arrivals = W.accepted_arrivals(
        spark.createDataFrame([(p, m, len(c), bytearray(c)) for p, m, c in rows], W.MAIL_FILES_SCHEMA)
    ).groupBy("message_id").agg(F.min(F.struct("modified", "path")).alias("f"), F.count("*").alias("n"))
    want = {r.message_id: r for r in arrivals.collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key].first_path == row.f.path
        assert got[key].arrivals == row.n


@pytest.mark.parametrize("job", ["stream_late_arrivals", "stream_dedupe_messages", "stream_hourly_forwards", "stream_ingest_mail", "stream_sender_daily_counts"])
def test_small_files_share_a_batch(spark, scratch, landing, job):
    for number, row in enumerate(landed_rows()[:4]):
        write_part(f"{landing}/mail_files.parquet", f"part-{number}.parquet", [row])
    assert getattr(jobs, job)(spark, landing, f"{scratch}/target").count() > 0
    assert [name for name in os.listdir(f"{scratch}/target/checkpoint/commits") if not name.startswith(".")] == ["0"]
