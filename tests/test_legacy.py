import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mailyard.operators import legacy as L
from mailyard.schemas import EMAIL_COLUMNS


def test_split_records_handles_quotes_and_line_breaks():
    text = 'a,"b, c",d\r\n"multi\nline","say ""hi""",\r\nlast,,x'
    out = list(L.split_records(text))
    assert [r for r, _ in out] == ['a,"b, c",d', '"multi\nline","say ""hi""",', "last,,x"]
    assert [f for _, f in out] == [["a", "b, c", "d"], ["multi\nline", 'say "hi"', None], ["last", None, "x"]]


def test_split_records_empty_text():
    assert list(L.split_records("")) == []


def test_records_leave_in_bounded_batches():
    when = pa.array([dt.datetime(2002, 1, 1)] * 2, pa.timestamp("us", tz="UTC"))
    content = [b"".join(b"%02d,%s\r\n" % (i, b"x" * 97) for i in range(25)), None]
    file = pa.RecordBatch.from_arrays([pa.array(["a", "b"]), pa.array(["emails"] * 2), when, pa.array(content)], ["file_name", "kind", "exported_at", "content"])
    batches = list(L.record_batches([file], batch_bytes=400))
    assert [len(batch) for batch in batches] == [4] * 6 + [1]
    rows = [row for batch in batches for row in batch.to_pylist()]
    assert [row["record_no"] for row in rows] == list(range(1, 26))
    assert rows[24]["fields"] == ["24", "x" * 97] and rows[24]["file_name"] == "a"


def email_record(**over):
    values = {
        "message_id": "1", "sender": "a@corp.example", "recipients": "b@corp.example",
        "copied_recipients": "", "blind_copied_recipients": "", "subject": "Hi",
        "date": "2001-05-14 23:39:00", "sender_name": "A", "recipient_names": "B",
        "copied_names": "", "blind_copied_names": "", "body": '"two\nlines"',
        "is_forwarded": "False", "is_chain": "True", "chain_count": "2", "source_folder": "a/inbox/1.",
    }
    values.update(over)
    return ",".join(values[c] for c in EMAIL_COLUMNS)


@pytest.fixture(scope="module")
def exports(spark):
    # Made-up export files of an earlier run.
    emails_old = "\r\n".join(
        [
            email_record(),
            email_record(message_id="2", date="2001-02-30 10:00:00"),
            email_record(message_id="3", is_chain="yes"),
            email_record(message_id="4", chain_count="1.5"),
            "5,short,record",
            email_record(message_id="6", sender="old@corp.example"),
        ]
    ) + "\r\n"
    emails_new = email_record(message_id="6", sender="new@corp.example", source_folder="z/inbox/9.") + "\r\n"
    users = "a@corp.example,Ann,True\r\n,Nobody,False\r\nb@corp.example,,maybe\r\n c@corp.example ,Cy,False\r\n"
    rows = [
        ("e1.csv", "emails", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), emails_old),
        ("e2.csv", "emails", dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc), emails_new),
        ("u1.csv", "users", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), users),
        ("empty.csv", "users", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), ""),
    ]
    return spark.createDataFrame(
        [(n, k, t, bytearray(c.encode("latin-1"))) for n, k, t, c in rows],
        "file_name string, kind string, exported_at timestamp, content binary",
    )


def test_typed_emails_fit_rules(exports):
    typed = L.typed_emails(L.legacy_records(exports))
    reasons = {r.message_id: r.reason for r in typed.collect()}
    assert reasons == {"1": None, "2": "bad_date", "3": "bad_boolean", "4": "bad_integer", "5": "field_count", "6": None}
    loaded = {r.message_id: r for r in L.loaded_emails(typed).collect()}
    assert loaded["1"].body == "two\nlines"
    assert loaded["1"].copied_recipients is None
    assert loaded["1"].date == dt.datetime(2001, 5, 14, 23, 39)
    assert loaded["1"].chain_count == 2 and loaded["1"].is_chain is True


def test_typed_users_keep_values_verbatim(exports):
    typed = L.typed_users(L.legacy_records(exports))
    rows = sorted((r.email_address or "", r.reason or "") for r in typed.collect())
    assert rows == [("", "empty_address"), (" c@corp.example ", ""), ("a@corp.example", ""), ("b@corp.example", "bad_boolean")]


def test_file_totals_account_for_every_record(exports):
    records = L.legacy_records(exports)
    typed = L.typed_emails(records).select("file_name", "reason").unionByName(
        L.typed_users(records).select("file_name", "reason")
    )
    totals = {r.file_name: r for r in L.file_totals(exports, typed).collect()}
    assert (totals["e1.csv"].records, totals["e1.csv"].loaded, totals["e1.csv"].rejected) == (6, 2, 4)
    assert (totals["e2.csv"].records, totals["e2.csv"].loaded) == (1, 1)
    assert (totals["u1.csv"].records, totals["u1.csv"].loaded, totals["u1.csv"].rejected) == (4, 2, 2)
    assert (totals["empty.csv"].records, totals["empty.csv"].loaded) == (0, 0)
    for r in totals.values():
        assert r.records == r.loaded + r.rejected


def test_merge_prefers_tree_and_latest_export_and_is_idempotent(spark, exports):
    legacy = L.loaded_emails(L.typed_emails(L.legacy_records(exports)))
    current = legacy.where(F.col("message_id") == "1").drop("file_name", "exported_at").withColumn(
        "sender", F.lit("tree@corp.example")
    ).withColumn("origin", F.lit("tree"))
    merged = L.merge_legacy(current, legacy)
    rows = {r.message_id: r for r in merged.collect()}
    assert rows["1"].sender == "tree@corp.example" and rows["1"].origin == "tree"
    assert rows["6"].sender == "new@corp.example" and rows["6"].origin == "legacy"
    again = L.merge_legacy(merged, legacy)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_diff_lists_only_differing_columns(spark, exports):
    legacy = L.loaded_emails(L.typed_emails(L.legacy_records(exports)))
    latest = legacy.where((F.col("message_id") == "6") & (F.col("file_name") == "e2.csv"))
    current = latest.drop("file_name", "exported_at").withColumn("subject", F.lit(None).cast("string"))
    diff = L.legacy_current_diff(legacy, current).collect()
    assert [(d.column_name, d.legacy_value, d.current_value) for d in diff] == [("subject", "Hi", None)]
