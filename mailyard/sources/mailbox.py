"""Mailbox-tree sources.

A mailbox tree is ``owner/folder[/sub]/name`` below a root. A file is a
message file when it lies inside a subdirectory of the root (its path holds
a '/') and its own name does not start with '.'. Empty files, '_' names,
names with ':' and files inside dot-directories all count. Spark's
``binaryFile`` reader silently skips several of these, so the tree is listed
explicitly instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_message_path(path: Column) -> Column:
    """The tree's file rule: inside a subdirectory, name not dot-prefixed."""
    name = F.substring_index(path, "/", -1)
    return path.contains("/") & ~name.startswith(".")


# What is known of repeated paths is broadcast up to this many bytes; beyond
# that, the newest version per path is found with one full shuffle.
BROADCAST_BYTES = 256 << 20


def _newest(files: DataFrame) -> DataFrame:
    others = [c for c in files.columns if c != "path"]
    newest = F.max_by(F.struct(*others), F.struct("modified", "content")).alias("v")
    return files.groupBy("path").agg(newest).select("path", "v.*").select(*files.columns)


def current_files(files: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """One row per path: its latest landed version, with all columns of ``files``.

    The latest ``modified`` wins; among equal times the greatest content in
    byte order wins, so exact repeats collapse and the choice never depends
    on row order.

    Most paths land once. Those that land more often, and their latest time,
    are found from the two narrow columns and broadcast if they are small
    enough; one scan of the files then drops the older versions, without a
    shuffle. Only versions of one path with the same latest time are read
    again and compared by content. Otherwise every file takes one shuffle.
    """
    landings = files.groupBy("path", "modified").agg(F.count("*").alias("rows"))
    repeated = (
        landings.groupBy("path")
        .agg(F.max(F.struct("modified", "rows")).alias("last"), F.sum("rows").alias("rows"))
        .where("rows > 1")
        .select("path", F.col("last.modified").alias("_latest"), F.col("last.rows").alias("_ties"))
    )
    size = repeated.agg(
        F.coalesce(F.sum(F.octet_length("path") + 64), F.lit(0)).alias("bytes"), F.count_if(F.col("_ties") > 1).alias("tied")
    ).first()
    if size.bytes > broadcast_bytes:
        return _newest(files)
    # Parsing is CPU-bound and runs in the scan's tasks. A large input has
    # far more splits than cores; a small one (a single file) may have one,
    # so it is spread round-robin over every core first.
    cores = files.sparkSession.sparkContext.defaultParallelism
    spread = files.repartition(cores) if files.rdd.getNumPartitions() < cores else files
    if not size.bytes:
        return spread
    is_latest = F.col("modified").eqNullSafe(F.col("_latest"))
    last = spread.join(F.broadcast(repeated), "path", "left").where(F.col("_ties").isNull() | (is_latest & (F.col("_ties") == 1)))
    if not size.tied:
        return last.select(*files.columns)
    tied = files.join(F.broadcast(repeated.where("_ties > 1")), "path").where(is_latest)
    return last.select(*files.columns).unionByName(_newest(tied.select(*files.columns)))


def scan_mailbox(mail_files: DataFrame) -> DataFrame:
    """Every message file of the tree, once, as ``path, content``.

    ``mail_files`` holds ``path, modified, length, content`` rows, one per
    landing of a file. The file rule depends on the path alone, so the filter
    runs before the de-duplicating shuffle.
    """
    return scan_mailbox_sized(mail_files).select("path", "content")


def scan_mailbox_sized(mail_files: DataFrame) -> DataFrame:
    """Like :func:`scan_mailbox`, keeping ``modified`` and ``length``."""
    files = mail_files.where(is_message_path(F.col("path")))
    return current_files(files.select("path", "modified", "length", "content"))


_PATHS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
    ]
)

_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _filesystem(uri: str):
    import pyarrow.fs as pafs

    if "://" in uri:
        fs, base = pafs.FileSystem.from_uri(uri)
    else:
        fs, base = pafs.LocalFileSystem(), uri
    return fs, base.rstrip("/")


def read_mailbox_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read a mailbox tree from a filesystem into ``mail_files`` rows.

    The Spark driver lists only the root's immediate entries (one per mailbox
    owner). Owners' subtrees are listed on the executors; the file paths are
    then hash-spread so that a mailbox holding a large share of all files is
    read by many tasks, and the bytes are read there with ``pyarrow.fs``.
    Nothing but the owner names passes through the Spark driver. Root-level files
    are kept so that control totals can count them; :func:`scan_mailbox`
    applies the file rule.
    """
    import pyarrow.fs as pafs

    fs, base = _filesystem(root)
    top = fs.get_file_info(pafs.FileSelector(base, recursive=False))
    entries = [(i.path[len(base) + 1:], i.type == pafs.FileType.Directory) for i in top]
    owners = spark.createDataFrame(entries, "entry string, is_dir boolean")
    uri = root

    def list_owner(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs2

        fs2, base2 = _filesystem(uri)
        for batch in batches:
            for entry, is_dir in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if is_dir:
                    sel = pafs2.FileSelector(f"{base2}/{entry}", recursive=True)
                    infos = [i for i in fs2.get_file_info(sel) if i.type == pafs2.FileType.File]
                else:
                    infos = fs2.get_file_info([f"{base2}/{entry}"])
                yield pa.RecordBatch.from_pydict(
                    {
                        "path": [i.path[len(base2) + 1:] for i in infos],
                        "modified": [i.mtime for i in infos],
                    },
                    schema=pa.schema([("path", pa.string()), ("modified", pa.timestamp("us", tz="UTC"))]),
                )

    def read_files(batches):
        import pyarrow as pa

        fs2, base2 = _filesystem(uri)
        for batch in batches:
            paths = batch.column(0).to_pylist()
            data = []
            for p in paths:
                with fs2.open_input_stream(f"{base2}/{p}") as f:
                    data.append(f.read())
            yield pa.RecordBatch.from_pydict(
                {
                    "path": paths,
                    "modified": batch.column(1),
                    "length": [len(d) for d in data],
                    "content": data,
                },
                schema=pa.schema(
                    [
                        ("path", pa.string()),
                        ("modified", pa.timestamp("us", tz="UTC")),
                        ("length", pa.int64()),
                        ("content", pa.binary()),
                    ]
                ),
            )

    listed = owners.repartition(max(1, len(entries))).mapInArrow(list_owner, _PATHS)
    return listed.repartition("path").mapInArrow(read_files, _LISTING)
