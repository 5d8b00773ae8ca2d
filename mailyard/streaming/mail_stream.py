"""Structured Streaming over landing mailbox files.

``mail_files`` is read as a file stream: every new Parquet file in the
landing folder is a new set of arrivals. Each job keeps its progress and
state in a checkpoint below the cluster's shared folder and writes every
micro-batch to a folder named after its batch id, overwriting it, so a
batch replayed after a restart replaces its own output instead of adding to
it. Jobs run with ``availableNow``: they process what has landed and stop;
run again, they resume from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions.dates import epoch_seconds, utc_wall
from mailyard.operators import messages as M
from mailyard.schemas import EMAIL_COLUMNS
from mailyard.sources.mailbox import current_files, is_message_path

MAIL_FILES_SCHEMA = "path string, modified timestamp, length bigint, content binary"
MAIL_LANDINGS_SCHEMA = "path string, landed_at timestamp, content binary"

# Every batch has a fixed cost, so many small files share one. A larger file is a batch of its own.
BATCH_BYTES = 1 << 30

# An arrival is late when it lands more than this many seconds after its Date.
LATE_SECONDS = 30 * 24 * 3600


def _is_dir(path: str) -> bool:
    import pyarrow.fs as pafs

    if "://" in path:
        fs, base = pafs.FileSystem.from_uri(path)
    else:
        fs, base = pafs.LocalFileSystem(), path
    return fs.get_file_info(base).type == pafs.FileType.Directory


def landing_stream(spark: SparkSession, root: str, table: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A table of a delivery as a stream, in batches of ``BATCH_BYTES`` or else of ``files_per_batch`` landed files."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if _is_dir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def mail_file_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """``mail_files`` of a delivery as a stream."""
    return landing_stream(spark, root, "mail_files", MAIL_FILES_SCHEMA, files_per_batch)


def parsed_arrivals(stream: DataFrame) -> DataFrame:
    """Every arriving message file, parsed, with ``modified`` kept."""
    files = stream.where(is_message_path(F.col("path"))).select("path", "modified", "content")
    return M.parsed_messages(files)


def accepted_arrivals(stream: DataFrame) -> DataFrame:
    return parsed_arrivals(stream).where(F.col("reject_reason").isNull())


def run_batches(df: DataFrame, sink: str, checkpoint: str, output_mode: str = "append", handler=None) -> None:
    """Run a streaming query over all landed files, one output folder per batch.

    ``handler(batch, batch_id, sink)`` may write more than the default: by
    default each batch is written to ``sink/batch_id=N``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if handler is not None:
            handler(batch, batch_id, sink)
        else:
            batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(write)
        .start()
    )
    query.awaitTermination()


def read_batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All batch folders of a sink, with ``batch_id``; empty if none was written."""
    try:
        return spark.read.schema(schema + ", batch_id bigint").parquet(sink)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema + ", batch_id bigint")
        raise


def last_batch(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The newest batch of a complete-mode sink: the full result as of now."""
    batches = read_batches(spark, sink, schema)
    newest = batches.agg(F.max("batch_id").alias("batch_id"))
    return batches.join(newest, "batch_id").drop("batch_id")


# --- ingest: the emails table kept current by path ------------------------------

def _ingest_batch(batch: DataFrame, batch_id: int, sink: str) -> None:
    versions = f"{sink}/versions/batch_id={batch_id}"
    parsed = M.parsed_messages(batch.withColumn("_content", F.col("content")))
    rows = parsed.select("path", "modified", F.col("_content").alias("content"), "reject_reason", *EMAIL_COLUMNS)
    rows.write.mode("overwrite").parquet(versions)
    rejects = M.rejects(batch.sparkSession.read.parquet(versions))
    rejects.write.mode("overwrite").parquet(f"{sink}/rejects/batch_id={batch_id}")


def ingest_stream(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append every landed version of a message file, parsed, and the rejects.

    The stream keeps no state beyond its progress; which version of a path
    counts is settled by :func:`current_emails`. The raw content stays beside
    the parsed columns, to settle versions with the same time.
    """
    files = stream.where(is_message_path(F.col("path"))).select("path", "modified", "content")
    run_batches(files, sink, checkpoint, "append", _ingest_batch)


def current_emails(spark: SparkSession, sink: str) -> DataFrame:
    """The emails table as of the last batch.

    The newest version per path counts, in whatever order versions arrived;
    a path whose newest version is rejected is absent.
    """
    return M.accepted(current_files(spark.read.parquet(f"{sink}/versions").drop("batch_id")))


# --- stateful reports over arrivals ---------------------------------------------


def late_arrivals(stream: DataFrame) -> DataFrame:
    """Per mailbox: arrivals, late arrivals and the greatest lag (stateful)."""
    arrivals = accepted_arrivals(stream).select(
        F.substring_index("path", "/", 1).alias("mailbox"),
        (epoch_seconds(utc_wall(F.col("modified"))) - epoch_seconds(F.col("date"))).alias("lag"),
    )
    return arrivals.groupBy("mailbox").agg(
        F.count("*").alias("arrivals"),
        F.count_if(F.col("lag") > LATE_SECONDS).alias("late"),
        F.max("lag").alias("max_lag_seconds"),
    )


def hourly_forwards(stream: DataFrame) -> DataFrame:
    """Messages, forwards and chains per one-hour tumbling window of landing time."""
    arrivals = accepted_arrivals(stream)
    return (
        arrivals.groupBy(F.window("modified", "1 hour").alias("w"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("is_forwarded")).alias("forwards"),
            F.count_if(F.col("is_chain")).alias("chains"),
        )
        .select(F.col("w.start").alias("window_start"), "messages", "forwards", "chains")
    )


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Per batch and key: the earliest arriving row and the number of arrivals.

    Rows arrive in ``modified`` order, equal times in path order, so the
    earliest arrival is the least ``(modified, path)``; keys are resolved
    across batches when read.
    """
    return accepted_arrivals(stream).select("message_id", "modified", "path")


FIRSTS_SCHEMA = "message_id string, first_path string, first_modified timestamp"


def _first_batch(batch: DataFrame, batch_id: int, sink: str) -> None:
    spark = batch.sparkSession
    per_key = batch.groupBy("message_id").agg(
        F.min(F.struct("modified", "path")).alias("first"), F.count("*").alias("arrivals")
    ).persist()
    per_key.select("message_id", "arrivals").write.mode("overwrite").parquet(f"{sink}/arrivals/batch_id={batch_id}")
    # Keys emitted by earlier batches only, so a replayed batch never
    # excludes its own keys.
    seen = read_batches(spark, f"{sink}/firsts", FIRSTS_SCHEMA).where(F.col("batch_id") < batch_id)
    new = per_key.join(seen.select("message_id"), "message_id", "left_anti").select(
        "message_id", F.col("first.path").alias("first_path"), F.col("first.modified").alias("first_modified")
    )
    new.write.mode("overwrite").parquet(f"{sink}/firsts/batch_id={batch_id}")
    per_key.unpersist()


def dedupe_stream(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Emit each key once, at its first arrival; count every arrival."""
    run_batches(first_arrivals(stream), sink, checkpoint, "append", _first_batch)


def first_arrivals_table(spark: SparkSession, sink: str) -> DataFrame:
    """The emitted first arrivals with the arrivals counted so far."""
    firsts = read_batches(spark, f"{sink}/firsts", FIRSTS_SCHEMA).drop("batch_id")
    arrivals = (
        read_batches(spark, f"{sink}/arrivals", "message_id string, arrivals bigint")
        .groupBy("message_id")
        .agg(F.sum("arrivals").cast("bigint").alias("arrivals"))
    )
    return firsts.join(arrivals, "message_id")
