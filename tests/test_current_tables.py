"""Tables kept current against a rebuild from the files then present. All mail is made up for the tests."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mailyard.operators import directory as U
from mailyard.operators import messages as M
from mailyard.plans import current_tables, jobs
from mailyard.plans.current_tables import CurrentTables, apply_deliveries
from made_up_mail import rows_of

UTC = dt.timezone.utc
START = dt.datetime(2004, 1, 1, tzinfo=UTC)
FILES = "path string, at timestamp, content binary"


def mail(chance: random.Random) -> bytes:
    sender, name = chance.choice([("ann@corp.example", "Ann Lee"), ("ann@corp.example", "A. Lee"), ("bob@else.example", "Bob"), ("cy@corp.example", "")])
    date = chance.choice(["Mon, 14 May 2001 16:39:00 -0700", "Mon, 14 May 2001 16:39:00 -0700", "never"])
    return f"Message-ID: <{chance.randrange(99)}.1@x>\nDate: {date}\nFrom: {sender}\nTo: dee@corp.example\nX-From: {name} <x>\nX-To: Dee <x>\n\nHello".encode()


def deliveries(seed: int, count: int) -> list[list[tuple]]:
    """Rows ``path, at, content``: repeated, removed and unchanged files, and two versions at one time."""
    chance = random.Random(seed)
    paths = [f"{owner}/inbox/{i}." for owner in ("lee-a", "ray-b") for i in range(5)] + ["root.txt", "lee-a/.hidden"]
    made = []
    for number in range(count):
        at = START + dt.timedelta(days=number)
        rows = [(chance.choice(paths), at, chance.choice([None, mail(chance), mail(chance)])) for _ in range(8)]
        made.append(rows + rows[:2])
    return made


def present(rows) -> dict[str, bytes]:
    latest = {}
    for path, at, content in rows:
        version = at or dt.datetime.min.replace(tzinfo=UTC), content is not None, content or b""
        if "/" in path and not path.split("/")[-1].startswith(".") and version > latest.get(path, (dt.datetime.min.replace(tzinfo=UTC), False, b"")):
            latest[path] = version
    return {path: content for path, (_, there, content) in latest.items() if there}


def rebuilt(spark, files: dict[str, bytes]) -> tuple[list, list, list]:
    table = spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")
    parsed = M.parsed_messages(table)
    emails = M.accepted(parsed)
    return rows_of(emails), rows_of(M.rejects(parsed)), rows_of(U.users_table(U.message_users(emails)))


def standing(tables: CurrentTables) -> tuple[list, list, list]:
    return rows_of(tables.emails()), rows_of(tables.rejects()), rows_of(tables.users())


def test_tables_equal_a_rebuild_after_every_delivery(spark, scratch):
    start, *later = deliveries(1, 4)
    tables = CurrentTables(spark, f"{scratch}/tables", buckets=3)
    tree = spark.createDataFrame([(p, None, c) for p, _, c in start if c], FILES)
    seen = [(p, None, c) for p, _, c in start if c]
    before = present(seen)
    for number, rows in enumerate(later, 1):
        landed = spark.createDataFrame([r for part in later[:number] for r in part], FILES).withColumnRenamed("at", "landed_at")
        report = apply_deliveries(tables, tree, landed).orderBy("landed_at").collect()
        seen += rows
        after = present(seen)
        expected = rebuilt(spark, after)
        assert standing(tables) == expected and len(report) == number
        both = before.keys() & after.keys()
        assert tuple(report[-1])[1:] == (
            len(after.keys() - before.keys()), sum(before[p] != after[p] for p in both), len(before.keys() - after.keys()), *map(len, expected)
        )
        before = after
    tables.apply(spark.createDataFrame(later[-1], FILES))
    tables.apply(spark.createDataFrame(later[0], FILES))  # older versions are no news either
    assert standing(tables) == expected
    assert tuple(tables.states().orderBy("number").collect()[-1])[2:5] == (0, 0, 0)


def test_a_stopped_run_leaves_the_tables_as_they_were(spark, scratch, monkeypatch):
    first, second = deliveries(2, 2)
    tables = CurrentTables(spark, f"{scratch}/tables", buckets=3)
    tables.apply(spark.createDataFrame(first, FILES))
    before, rewrite = standing(tables), CurrentTables._rewrite

    def stop_at_names(self, df, key, *rest):
        if key == "email_address":
            raise KeyboardInterrupt
        return rewrite(self, df, key, *rest)

    monkeypatch.setattr(CurrentTables, "_rewrite", stop_at_names)
    with pytest.raises(KeyboardInterrupt):
        tables.apply(spark.createDataFrame(second, FILES))
    assert standing(tables) == before
    monkeypatch.undo()
    tables.apply(spark.createDataFrame(second, FILES))
    assert standing(tables) == rebuilt(spark, present(first + second))


@pytest.mark.parametrize("seed", [3, 4])
def test_streamed_users_do_not_depend_on_batches_or_restarts(spark, scratch, seed):
    start, *later = deliveries(seed, 4)
    root = f"{scratch}/delivery"
    os.makedirs(f"{root}/mail_landings.parquet")
    tree = [(p, at, len(c), c) for p, at, c in start if c]
    utc = pa.timestamp("us", tz="UTC")
    schema = pa.schema([("path", pa.string()), ("modified", utc), ("length", pa.int64()), ("content", pa.binary())])
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in tree], schema), f"{root}/mail_files.parquet")
    rows = [row for part in later for row in part]
    random.Random(seed).shuffle(rows)  # late rows and rows in any order
    for number, cut in enumerate((rows[:7], rows[7:20], rows[20:])):
        landed = pa.schema([("path", pa.string()), ("landed_at", utc), ("content", pa.binary())])
        pq.write_table(pa.Table.from_pylist([dict(zip(landed.names, r)) for r in cut], landed), f"{root}/mail_landings.parquet/{number}.parquet")
        users = jobs.stream_upsert_users(spark, root, f"{scratch}/target")  # resumes each time
    seen = [(p, None, c) for p, _, c in start if c] + rows
    assert rows_of(users) == rebuilt(spark, present(seen))[2]


def test_deliveries_rewrite_no_unchanged_messages(spark, scratch):
    chance = random.Random(5)
    tables = CurrentTables(spark, f"{scratch}/tables", buckets=3)
    tree = spark.createDataFrame([(f"lee-a/inbox/{i}.", None, mail(chance)) for i in range(10)], FILES)
    landed = [(f"lee-a/inbox/{i}.", START + dt.timedelta(days=i), mail(chance)) for i in range(3)]
    assert apply_deliveries(tables, tree, spark.createDataFrame(landed, FILES).withColumnRenamed("at", "landed_at")).count() == 3
    assert spark.read.parquet(f"{scratch}/tables/runs/*/messages").count() == 10 + 3


def test_small_landed_files_update_the_users_once(spark, scratch):
    chance = random.Random(6)
    root, utc = f"{scratch}/delivery", pa.timestamp("us", tz="UTC")
    os.makedirs(f"{root}/mail_landings.parquet")
    tree = pa.schema([("path", pa.string()), ("modified", utc), ("length", pa.int64()), ("content", pa.binary())])
    pq.write_table(pa.Table.from_pylist([{"path": "lee-a/inbox/1.", "modified": START, "length": 1, "content": mail(chance)}], tree), f"{root}/mail_files.parquet")
    landed = pa.schema([("path", pa.string()), ("landed_at", utc), ("content", pa.binary())])
    for i in range(3):
        rows = [{"path": f"lee-a/inbox/{i}.", "landed_at": START, "content": mail(chance)}]
        pq.write_table(pa.Table.from_pylist(rows, landed), f"{root}/mail_landings.parquet/{i}.parquet")
    jobs.stream_upsert_users(spark, root, f"{scratch}/target")
    assert CurrentTables(spark, f"{scratch}/target/out/tables").states().count() == 2  # the tree and one batch


def test_versions_are_packed_tightly(spark, scratch):
    """They stay for good. The mail is made up for the test."""
    CurrentTables(spark, f"{scratch}/tables").apply(spark.createDataFrame([("lee-a/inbox/1.", START, bytearray(mail(random.Random(1))))], FILES))
    written = [f"{folder}/{name}" for folder, _, names in os.walk(f"{scratch}/tables/runs") for name in names if name.endswith(".parquet") and folder.endswith("/messages")]
    groups = [meta.row_group(i) for meta in map(pq.read_metadata, written) for i in range(meta.num_row_groups)]  # an empty file has none
    assert {group.column(0).compression for group in groups} == {"ZSTD"}


def test_first_files_are_not_sorted_by_path_to_find_replaced_ones(spark, scratch, monkeypatch):
    plans, write = [], current_tables.materialize

    def noted(df, path, **options):
        if path.endswith("/spans"):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, path, **options)

    monkeypatch.setattr(current_tables, "materialize", noted)
    first, second = deliveries(7, 2)
    tables = CurrentTables(spark, f"{scratch}/tables", buckets=3)
    for rows in (first, second):
        tables.apply(spark.createDataFrame(rows, FILES))
    assert ["Window" in plan for plan in plans] == [False, True]
    assert standing(tables) == rebuilt(spark, present(first + second))


def test_buckets_of_names_are_found_without_reading_them(spark, scratch, monkeypatch):
    names = spark.createDataFrame([(f"{name}@corp.example", name, True, 1) for name in ("ann", "bob", "cy", "dee")], current_tables._NAMES)
    tables = CurrentTables(spark, f"{scratch}/tables", buckets=3)
    monkeypatch.setattr(type(names), "collect", None)
    places = tables._rewrite(names, "email_address", f"{scratch}/names", {}, set())
    gone = tables._rewrite(names.limit(0), "email_address", f"{scratch}/none", places, set(places))
    monkeypatch.undo()
    assert rows_of(tables._read(places, current_tables._NAMES)) == rows_of(names)
    assert gone == {}


def test_tables_can_start_without_files(spark, scratch):
    tables = CurrentTables(spark, f"{scratch}/tables", buckets=3)
    for rows in ([], [("lee-a/inbox/1.", START, None)], [("lee-a/inbox/1.", START, mail(random.Random(8)))]):
        tables.apply(spark.createDataFrame(rows, FILES))
        assert standing(tables) == rebuilt(spark, present(rows))
