"""Emails, rejects and users kept current as mailbox files change, without a rebuild.

Two tables stand below one location. ``messages`` is a log of the versions of
every path, removals included: the raw file and its parsed columns. A change
adds its versions and rewrites none; the last version of a path counts.
``names`` counts, for every address and name, the messages that give them. So a
changed or removed message can take back what it gave before. It is small,
divided by hash into buckets, and only buckets that change are rewritten.

Everything is written to new folders. One small file, written last, then names
the folders that count. A run that stops earlier leaves the tables as they
were, and changes applied again are no news.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.operators import directory as U
from mailyard.operators import messages as M
from mailyard.schemas import DEFAULT_DOMAIN, EMAIL_COLUMNS, EMAILS
from mailyard.session import materialize
from mailyard.sources.mailbox import BROADCAST_BYTES, current_files, is_message_path

_MESSAGES = "path string, number long, at timestamp, content binary, reject_reason string, " + ", ".join(
    f"`{f.name}` {f.dataType.simpleString()}" for f in EMAILS
)
_NAMES = "email_address string, user_name string, is_employee boolean, messages long"
_COUNTS = ["added", "changed", "removed", "emails", "rejects", "users"]
_STATES = "number long, at timestamp, " + "".join(f"{c} long, " for c in _COUNTS) + "messages string, name_buckets map<int,string>"


#: Versions of files are kept for good, the raw file and its parsed text, so they are packed tightly.
_PACKED = {"compression": "zstd"}

_PEOPLE = [column for role in U.ROLES for column in role]
#: What must be known of a version when another replaces it.
_FACTS = ["path", "number", "at", "content", "reject_reason", *_PEOPLE]


def _is_email() -> Column:
    return F.col("content").isNotNull() & F.col("reject_reason").isNull()


def _file_counts(spans: DataFrame) -> DataFrame:
    """For every change ``number``: files added, changed and removed, and by how many the emails and rejects grew."""
    was, now = F.col("old_digest").isNotNull(), F.col("digest").isNotNull()
    was_email, is_email = F.coalesce("old_is_email", F.lit(False)), F.col("is_email")
    return spans.groupBy("number").agg(
        F.count_if(~was & now).alias("added"),
        F.count_if(was & now & (F.col("old_digest") != F.col("digest"))).alias("changed"),
        F.count_if(was & ~now).alias("removed"),
        (F.count_if(is_email) - F.count_if(was_email)).alias("emails"),
        (F.count_if(now & ~is_email) - F.count_if(was & ~was_email)).alias("rejects"),
    )


@dataclass
class CurrentTables:
    """The standing tables below ``location``, which keeps its own number of ``buckets`` and ``domain``."""

    spark: SparkSession
    location: str
    domain: str = DEFAULT_DOMAIN
    buckets: int = 32

    # --- reading ---

    def states(self) -> DataFrame:
        """One row for every set of changes applied, with its counts. Number 0 is the start."""
        try:
            return self.spark.read.schema(_STATES).parquet(f"{self.location}/states")
        except Exception as error:
            if "PATH_NOT_FOUND" in str(error):
                return self.spark.createDataFrame([], _STATES)
            raise

    def _state(self):
        return self.states().orderBy(F.desc("number")).first()

    def _read(self, places: dict[int, str], schema: str, only: set[int] | None = None) -> DataFrame:
        paths = [f"{path}/bucket={bucket}" for bucket, path in places.items() if only is None or bucket in only]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _log(self) -> DataFrame:
        folders = [r.messages for r in self.states().where("messages is not null").select("messages").collect()]
        return self.spark.read.schema(_MESSAGES).parquet(*folders) if folders else self.spark.createDataFrame([], _MESSAGES)

    def _messages(self) -> DataFrame:
        """The last version of every path."""
        return current_files(self._log().withColumn("modified", F.col("number"))).drop("modified")

    def emails(self) -> DataFrame:
        return self._messages().where(_is_email()).select(*EMAIL_COLUMNS)

    def rejects(self) -> DataFrame:
        """``path, reason`` of every message file that cannot be parsed."""
        return self._messages().where("content is not null and reject_reason is not null").select("path", F.col("reject_reason").alias("reason"))

    def users(self) -> DataFrame:
        state = self._state()
        return U.users_table(self._read(state.name_buckets if state else {}, _NAMES)).select("email_address", "user_name", "is_employee")

    # --- writing ---

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _touched(self, df: DataFrame, key: str) -> set[int]:
        return {r.bucket for r in df.select(self._bucket(key).alias("bucket")).distinct().collect()}

    def _rewrite(self, df: DataFrame, key: str, path: str, places: dict[int, str], touched: set[int]) -> dict[int, str]:
        """Write the rows of ``touched`` buckets below ``path``; return where every bucket now is."""
        df.withColumn("bucket", self._bucket(key)).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        files = self.spark.read.schema("bucket int").parquet(path).inputFiles()  # their folders tell the buckets, so no row is read
        written = {int(file.split("/")[-2].removeprefix("bucket=")) for file in files}
        return {b: p for b, p in places.items() if b not in touched} | dict.fromkeys(written, path)

    def apply(self, files: DataFrame, at: dt.datetime | None = None) -> None:
        """Bring the tables up to date with ``path, at, content`` rows; NULL content means that the file is gone.

        The version with the latest ``at`` counts, of several the one with the
        greatest content, in whatever order versions come. ``at`` NULL is
        earlier than all others. The argument ``at`` is kept with the counts.
        """
        newest = current_files(files.where(is_message_path(F.col("path"))).select("path", F.col("at").alias("modified"), "content"))
        self._append(newest.select("path", F.col("modified").alias("at"), "content", F.lit(0).alias("step")), [at])

    def apply_each(self, files: DataFrame) -> None:
        """Like one :meth:`apply` for every distinct ``at``, in ascending order, but in one pass over the tables."""
        times = [r.at for r in files.select("at").distinct().orderBy("at").collect()]
        if times:
            steps = self.spark.createDataFrame(list(enumerate(times)), "step int, at timestamp")
            versions = files.where(is_message_path(F.col("path"))).groupBy("path", "at").agg(F.max("content").alias("content"))
            self._append(versions.join(F.broadcast(steps), "at").select("path", "at", "content", "step"), times)

    def _last_versions(self, paths: DataFrame) -> DataFrame:
        """The last version of each of ``paths``, as far as there is one."""
        size = paths.agg(F.sum(F.octet_length("path") + 64)).first()[0] or 0
        log = self._log().select(*_FACTS).join(F.broadcast(paths) if size <= BROADCAST_BYTES else paths, "path", "left_semi")
        return log.groupBy("path").agg(F.max_by(F.struct(*_FACTS[1:]), "number").alias("last")).select("path", "last.*")

    def _append(self, versions: DataFrame, times: list[dt.datetime | None]) -> None:
        """Add ``path, at, content, step`` rows, one for a path and step, and one state for each step, which ``times`` lists."""
        state, run = self._state(), f"{self.location}/runs/{uuid.uuid4().hex}"
        first, names = (state.number + 1, state.name_buckets) if state else (0, {})
        stored = materialize(self._last_versions(versions.select("path").distinct()), f"{run}/replaced", **_PACKED) if state else self._log().select(*_FACTS)
        old = stored.select("path", F.struct("at", "content").alias("old"))
        newer = versions.join(old, "path", "left").where(F.col("old").isNull() | (F.struct("at", "content") > F.col("old"))) if state else versions
        parsed = M.parsed_messages(newer.select("path", "at", "step", F.coalesce("content", F.lit(b"")).alias("content"), F.col("content").alias("file")))
        reason = F.when(F.col("file").isNotNull(), F.col("reject_reason")).alias("reject_reason")
        number = (F.col("step") + F.lit(first)).cast("long").alias("number")
        parsed.select("path", number, "at", F.col("file").alias("content"), reason, *EMAIL_COLUMNS).write.options(**_PACKED).parquet(f"{run}/messages")
        changes = self.spark.read.schema(_MESSAGES).parquet(f"{run}/messages")

        # Every version with what it replaces and the number of the one that replaces it.
        facts = ["path", "number", F.sha2("content", 256).alias("digest"), _is_email().alias("is_email"), *_PEOPLE]
        if state or len(times) > 1:
            both = changes.select(*_FACTS).unionByName(stored.join(changes.select("path"), "path", "left_semi")).select(*facts)
            in_order = Window.partitionBy("path").orderBy("number")
            replaced = {"old_digest": F.lag("digest"), "old_is_email": F.lag("is_email"), "until": F.lead("number")}
            paired = both.withColumns({name: other.over(in_order) for name, other in replaced.items()})
        else:  # the first files replace nothing, so they need not be brought together by path
            nothing = {"old_digest": "string", "old_is_email": "boolean", "until": "long"}
            paired = changes.select(*facts).withColumns({name: F.lit(None).cast(kind) for name, kind in nothing.items()})
        spans = materialize(paired.drop("path"), f"{run}/spans", **_PACKED)

        new_names, users = self._move_names(spans, first, names, run)
        counts = {r.number: r for r in _file_counts(spans.where(F.col("number") >= first)).collect()}
        totals = [state.emails, state.rejects, state.users] if state else [0, 0, 0]
        rows = []
        for number, at in enumerate(times, first):
            news = counts.get(number)
            files = [news[c] if news else 0 for c in _COUNTS[:5]]
            totals = [total + more for total, more in zip(totals, [*files[3:], users.get(number, 0)], strict=True)]
            rows.append((number, at, *files[:3], *totals, None, None))
        rows[-1] = (*rows[-1][:-2], f"{run}/messages" if counts else None, new_names)
        self.spark.createDataFrame(rows, _STATES).coalesce(1).write.mode("append").parquet(f"{self.location}/states")

    def _move_names(self, spans: DataFrame, first: int, names: dict[int, str], run: str) -> tuple[dict[int, str], dict[int, int]]:
        """Add the names that new messages give and take back those of replaced ones.

        Returns where the buckets are, and by how many addresses each change moved their number.
        """
        user = ["email_address", "user_name", "is_employee"]

        def given(messages: DataFrame, number: str, sign: int) -> DataFrame:
            found = U.message_users(messages.select(F.col(number).alias("source_folder"), *_PEOPLE), self.domain)
            return found.select(F.col("source_folder").alias("number"), *user, F.lit(sign).alias("messages"))

        emails = spans.where("is_email")
        moves = given(emails.where(F.col("number") >= first), "number", 1).unionByName(given(emails.where("until is not null"), "until", -1))
        moves = materialize(moves.groupBy("number", *user).agg(F.sum("messages").alias("messages")).where("messages != 0"), f"{run}/moves")
        touched = self._touched(moves, "email_address") if names else set()
        if names and not touched:
            return names, {}
        old = self._read(names, _NAMES, touched)
        new = old.unionByName(moves.drop("number")).groupBy(*user).agg(F.sum("messages").alias("messages")).where("messages > 0")
        places = self._rewrite(new, "email_address", f"{run}/names", names, touched)

        steps = old.withColumn("number", F.lit(first - 1).cast("long")).unionByName(moves).groupBy("email_address", "number").agg(F.sum("messages").alias("messages"))
        after = F.sum("messages").over(Window.partitionBy("email_address").orderBy("number"))
        known = steps.select("number", "messages", after.alias("after")).where(F.col("number") >= first)
        change = (F.col("after") > 0).cast("int") - (F.col("after") > F.col("messages")).cast("int")
        return places, {r.number: r.users for r in known.groupBy("number").agg(F.sum(change).alias("users")).collect()}


def apply_deliveries(tables: CurrentTables, tree: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Start from the files of ``tree`` if need be, then apply, in one pass, each delivery that is later than all before.

    ``deliveries`` has ``path, landed_at, content``. Returns one row for every
    delivery applied so far: ``landed_at``, the files added, changed and
    removed, and the rows that each table had afterwards.
    """
    if tables.states().isEmpty():
        tables.apply(tree.select("path", F.lit(None).cast("timestamp").alias("at"), "content"))
    last = tables.states().agg(F.max("at").alias("at")).first().at
    later = deliveries.where(F.lit(True) if last is None else F.col("landed_at") > F.lit(last))
    tables.apply_each(later.select("path", F.col("landed_at").alias("at"), "content"))
    return tables.states().where("at is not null").select(F.col("at").alias("landed_at"), *_COUNTS)
