"""Mailbox trees written as mbox files, which mail programs open."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.operators.messages import parsed_messages
from mailyard.sources.mailbox import _filesystem

MANIFEST = "folder string, messages bigint, bytes bigint, md5 string"


def entry(sent: str, content: bytes) -> bytes:
    """One message of an mbox file: separator line, the message with its own ``From`` lines quoted, and an empty line."""
    text = re.sub(rb"(?m)^(>*From )", rb">\1", content.replace(b"\r\n", b"\n"))
    return b"From - " + sent.encode() + b"\n" + text + (b"\n" if text.endswith(b"\n") else b"\n\n")


def _writer(target: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes each folder's messages, which arrive together and in order, and hands on its line of the manifest.

    A file gets its name once it is whole, so a task that is lost or runs twice leaves no half file under it.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _filesystem(target)
        folder, out = None, None

        def finish() -> pa.RecordBatch:
            out.close()
            fs.move(unfinished, f"{base}/{folder}.mbox")
            return pa.RecordBatch.from_pylist([{"folder": folder, "messages": messages, "bytes": size, "md5": digest.hexdigest()}])

        for batch in batches:
            for name, sent, content in zip(*batch.columns, strict=True):
                if name.as_py() != folder:
                    if out:
                        yield finish()
                    folder, messages, size, digest = name.as_py(), 0, 0, hashlib.md5()
                    unfinished = f"{base}/{folder}.{uuid.uuid4().hex}"
                    fs.create_dir(unfinished.rsplit("/", 1)[0], recursive=True)
                    out = fs.open_output_stream(unfinished)
                data = entry(sent.as_py(), content.as_py())
                out.write(data)
                digest.update(data)
                messages, size = messages + 1, size + len(data)
        if out:
            yield finish()

    return write


def export_mbox(files: DataFrame, target: str) -> DataFrame:
    """Write ``path, content`` as one mbox file per folder below ``target``, by date and path.

    Returns the manifest: ``folder, messages, bytes, md5``. Every action on it
    writes the files again, so write it once. A file has one writer, which holds
    one batch of messages at a time, however large the folder is.
    """
    at = F.coalesce("date", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    sent = F.format_string("%s %2d %s", F.date_format(at, "EEE MMM"), F.dayofmonth(at), F.date_format(at, "HH:mm:ss yyyy"))
    folder = F.regexp_replace("path", "/[^/]*$", "")
    ordered = (
        parsed_messages(files.select("path", "content", F.col("content").alias("message")))
        .select(folder.alias("folder"), sent.alias("sent"), "message", "date", "path")
        .repartition("folder")
        .sortWithinPartitions("folder", F.asc_nulls_first("date"), "path")
    )
    return ordered.select("folder", "sent", "message").mapInArrow(_writer(target), MANIFEST)
