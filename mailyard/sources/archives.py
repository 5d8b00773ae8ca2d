"""Archive deliveries: gzip-compressed tars of mailbox trees.

A gzip stream can't be split, so every archive is read by one task on a
worker, as a stream: once to check it, once more to hand on its members in
batches of bounded size. Only the compressed payload is held as a whole.
Repeated deliveries are dropped before that; the same shuffle spreads archives
over tasks. An archive is readable only if the tar directory reads to its end
and the whole gzip stream decompresses with a valid checksum.

Inside an archive the tree is rooted at ``maildir/``. A member is a message
file by the same rule as the mailbox tree: its path below the root holds a
'/' and its last segment does not start with '.'.
"""

from __future__ import annotations

import gzip
import io
import tarfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREE_ROOT = "maildir/"

#: Members leave a task in batches of about this many bytes.
BATCH_BYTES = 16 << 20

#: What reading a damaged archive raises.
DAMAGE = (tarfile.TarError, EOFError, OSError, zlib.error)

MEMBERS_SCHEMA = "archive_name string, readable boolean, path string, content binary"

STATUS_SCHEMA = (
    "archive_name string, deliveries bigint, readable boolean, members bigint, "
    "message_files bigint, bytes bigint"
)


def is_message_member(path: str) -> bool:
    """The tree's file rule for a path below the archive root."""
    return "/" in path and not path.rsplit("/", 1)[-1].startswith(".")


def _below_root(name: str) -> str | None:
    """A member name as a path below ``maildir/``, or None if outside it."""
    if name.startswith("./"):
        name = name[2:]
    if not name.startswith(TREE_ROOT):
        return None
    return name[len(TREE_ROOT):]


def _members(payload: bytes) -> Iterator[tuple[str, bytes]]:
    """Name and data of every regular file in an archive, one at a time; raises one of ``DAMAGE`` where it is damaged."""
    with tarfile.open(fileobj=io.BytesIO(payload), mode="r|gz") as tar:
        for info in tar:
            if info.isfile():
                handle = tar.extractfile(info)
                data = handle.read() if handle is not None else b""
                if len(data) != info.size:
                    raise tarfile.ReadError("short member")
                yield info.name, data
        end = tar.offset
    # Reading stops without an error at a damaged header; after the last member only zeros may follow.
    with gzip.open(io.BytesIO(payload)) as plain:
        plain.seek(end)
        while part := plain.read(1 << 20):
            if part.strip(b"\0"):
                raise tarfile.ReadError("damaged header")


def message_files(payload: bytes) -> Iterator[tuple[str, bytes]]:
    """Path and content of every message file in an archive."""
    for name, data in _members(payload):
        path = _below_root(name)
        if path is not None and is_message_member(path):
            yield path, data


def check_archive(payload: bytes) -> tuple[bool, int, int]:
    """Whether an archive reads to its end, and how many members and message files could be read in full."""
    members = messages = 0
    try:
        for name, _ in _members(payload):
            members += 1
            path = _below_root(name)
            messages += path is not None and is_message_member(path)
    except DAMAGE:
        return False, members, 0
    return True, members, messages


def _distinct_deliveries(mail_archives: DataFrame) -> DataFrame:
    """``archive_name, payload, deliveries``: repeated deliveries meet as one payload, never side by side."""
    digest = F.sha2(F.col("payload"), 256).alias("digest")
    return mail_archives.groupBy("archive_name", digest).agg(F.first("payload").alias("payload"), F.count("*").alias("deliveries")).drop("digest")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def expand(batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Members of the archives in ``batches``, in batches of about ``batch_bytes`` and one member at least."""
    schema = pa.schema([("archive_name", pa.string()), ("readable", pa.bool_()), ("path", pa.string()), ("content", pa.binary())])
    for batch in batches:
        for name, payload in zip(batch.column(0), batch.column(1), strict=True):
            name, payload = name.as_py(), payload.as_py()
            if not check_archive(payload)[0]:
                yield _batch([(name, False, None, None)], schema)
                continue
            rows, size = [], 0
            for path, data in message_files(payload):
                rows.append((name, True, path, data))
                size += len(data)
                if size >= batch_bytes:
                    yield _batch(rows, schema)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, schema)


def archive_members(mail_archives: DataFrame) -> DataFrame:
    """Message files of every distinct delivery, plus one row per bad archive.

    ``archive_name, readable, path, content``: a readable archive gives one
    row per message file; an unreadable one gives a single row with
    ``readable`` false and NULL ``path`` and ``content``.
    """
    return _distinct_deliveries(mail_archives).select("archive_name", "payload").mapInArrow(expand, MEMBERS_SCHEMA)


def scan_archive(mail_archives: DataFrame) -> DataFrame:
    """``archive_name, path, content`` of every message file in readable archives."""
    return archive_members(mail_archives).where("readable").select("archive_name", "path", "content")


def archive_integrity(mail_archives: DataFrame) -> DataFrame:
    """Per archive: deliveries, readability, members, message files, bytes."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["archive_name", "deliveries", "readable", "members", "message_files", "bytes"]
        for batch in batches:
            found = [(*check_archive(payload.as_py()), len(payload.as_py())) for payload in batch.column(2)]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, zip(*found, strict=True))], names)

    return _distinct_deliveries(mail_archives).select("archive_name", "deliveries", "payload").mapInArrow(check, STATUS_SCHEMA)
