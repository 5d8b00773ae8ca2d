import io
import tarfile

import pyarrow as pa
import pytest

from mailyard.sources import archives as A

MESSAGE = (
    "Message-ID: <1.2@x>\n"
    "Date: Mon, 14 May 2001 16:39:00 -0700\n"
    "From: ann@corp.example\n"
    "To: bob@corp.example\n"
    "Subject: Hi\n"
    "\n"
    "Body\n"
)


def make_archive(members: dict[str, bytes], dirs=("maildir/", "maildir/ann/")) -> bytes:
    """A gzip-compressed tar built in memory; contents are made up for the test."""
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for d in dirs:
            info = tarfile.TarInfo(d.rstrip("/"))
            info.type = tarfile.DIRTYPE
            tar.addfile(info)
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


MEMBERS = {
    "maildir/MANIFEST": b"list\n",
    "maildir/ann/inbox/1.": MESSAGE.encode(),
    "maildir/ann/inbox/.hidden": b"x",
    "maildir/ann/.dot/2.": MESSAGE.encode(),
    "maildir/ann/inbox/_3": b"",
    "maildir/ann/notes:4": MESSAGE.encode(),
}
MESSAGE_PATHS = {"ann/inbox/1.", "ann/.dot/2.", "ann/inbox/_3", "ann/notes:4"}


def test_archives_keep_the_tree_rule():
    archive = make_archive(MEMBERS)
    assert A.check_archive(archive) == (True, len(MEMBERS), len(MESSAGE_PATHS))
    files = dict(A.message_files(archive))
    assert set(files) == MESSAGE_PATHS
    assert files["ann/inbox/1."] == MESSAGE.encode()


def test_members_leave_in_bounded_batches():
    archive = make_archive({f"maildir/ann/inbox/{i}.": bytes([i]) * 1000 for i in range(25)})
    rows = pa.RecordBatch.from_pydict({"archive_name": ["a", "b"], "payload": [archive, archive[:100]]})
    *members, broken = A.expand([rows], batch_bytes=4000)
    assert [len(batch) for batch in members] == [4] * 6 + [1]
    assert [c for batch in members for c in batch["content"].to_pylist()] == [bytes([i]) * 1000 for i in range(25)]
    assert broken.to_pylist() == [{"archive_name": "b", "readable": False, "path": None, "content": None}]


def test_truncated_archive_gives_nothing():
    payload = make_archive({f"maildir/ann/inbox/{i}.": MESSAGE.encode() * 50 for i in range(20)})
    readable, members, messages = A.check_archive(payload[: len(payload) // 2])
    assert not readable
    assert messages == 0
    assert 0 < members < 20


def test_bad_checksum_is_unreadable():
    payload = bytearray(make_archive(MEMBERS))
    payload[-8] ^= 0xFF
    readable, _, messages = A.check_archive(bytes(payload))
    assert not readable and messages == 0


@pytest.fixture(scope="module")
def deliveries(spark):
    good = make_archive(MEMBERS)
    bad = make_archive({"maildir/bob/inbox/1.": MESSAGE.encode() * 200})
    rows = [
        ("a.tar.gz", good),
        ("a.tar.gz", good),
        ("b.tar.gz", bad[: len(bad) // 3]),
    ]
    return spark.createDataFrame(
        [(n, bytearray(p)) for n, p in rows], "archive_name string, payload binary"
    )


def test_scan_archive_counts_repeated_deliveries_once(deliveries):
    rows = A.scan_archive(deliveries).collect()
    assert sorted(r.path for r in rows) == sorted(MESSAGE_PATHS)
    assert {r.archive_name for r in rows} == {"a.tar.gz"}


def test_archive_integrity(deliveries):
    rows = {r.archive_name: r for r in A.archive_integrity(deliveries).collect()}
    assert rows["a.tar.gz"].deliveries == 2
    assert rows["a.tar.gz"].readable
    assert rows["a.tar.gz"].members == len(MEMBERS)
    assert rows["a.tar.gz"].message_files == len(MESSAGE_PATHS)
    assert rows["b.tar.gz"].deliveries == 1
    assert not rows["b.tar.gz"].readable
    assert rows["b.tar.gz"].message_files == 0
    total = sum(r.message_files for r in rows.values())
    assert total == A.scan_archive(deliveries).count()


def test_corrupt_archive_marker(deliveries):
    marks = A.archive_members(deliveries).where("not readable").collect()
    assert [(m.archive_name, m.path) for m in marks] == [("b.tar.gz", None)]
