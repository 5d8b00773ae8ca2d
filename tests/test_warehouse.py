"""A standing warehouse: loads, a blocked load, cleaning, merges and interrupted promotions."""

import pytest

from conftest import mail_rows
from golden import GOLDEN
from mailyard.plans import jobs
from mailyard.plans.warehouse import Warehouse


@pytest.fixture()
def place(scratch):
    return {"location": f"{scratch}/warehouse", "prefix": f"w{abs(hash(scratch))}_"}


def delivery(spark, folder: str, files: dict) -> str:
    mail_rows(spark, files).write.parquet(f"{folder}/mail_files.parquet")
    return folder


def copied(n: int) -> dict:
    """The made-up mailbox with one message filed ``n`` more times."""
    return GOLDEN | {f"bob/copies/{i}.": GOLDEN["ann/inbox/1."] for i in range(n)}


def folders(df) -> set[str]:
    return {r.source_folder for r in df.select("source_folder").collect()}


def test_a_failed_check_keeps_source_and_a_clean_load_replaces_it(spark, scratch, place):
    wh = Warehouse(spark, **place)
    clean = delivery(spark, f"{scratch}/clean", GOLDEN)
    checks = jobs.load_warehouse(spark, clean, **place)
    assert {r.violations for r in checks.collect()} == {0} and checks.count() == 10
    assert folders(wh.source_tables()["emails"]) == set(GOLDEN)

    blocked = jobs.load_warehouse(spark, delivery(spark, f"{scratch}/copies", copied(2)), **place)
    assert [(r.column_name, r.violations) for r in blocked.collect() if r.violations] == [("message_id", 1)]
    assert folders(wh.source_tables()["emails"]) == set(GOLDEN)
    assert len(folders(spark.table(f"{wh.landing}.emails"))) == len(GOLDEN) + 2

    fewer = {path: text for path, text in GOLDEN.items() if path.startswith("ann/")}
    report = jobs.promote_tables(spark, delivery(spark, f"{scratch}/fewer", fewer), **place)
    assert {r.table_name: (r.promoted, r.rows) for r in report.collect()}["emails"] == (True, 3)
    views = spark.table(f"{wh.dev}.emails_per_sender").collect()
    assert {r.sender: r.emails_per_sender for r in views} == {"ann@corp.example": 2, "a.lee@corp.example": 1}
    assert spark.table(f"{wh.dev}.total_emails_sent").first().total_emails == 3


def test_cleaning_quarantines_copies_and_missing_senders(spark, scratch, place):
    files = copied(2) | {"cy/inbox/9.": "Message-ID: <9.100.Mail.t@h>\nDate: Tue, 1 Jan 2002 03:00:00 +0000\nFrom:\n\nmade up\n"}
    root = delivery(spark, f"{scratch}/mail", files)
    for _ in range(2):
        rows = {(r.layer, r.name): r.rows for r in jobs.clean_and_promote(spark, root, **place).collect()}
        assert rows["quarantine", "repeated_key"] == 2 and rows["quarantine", "null_sender"] == 1
        assert rows["source", "emails"] == len(GOLDEN) and rows["dev", "total_emails_sent"] == 1
        assert folders(Warehouse(spark, **place).source_tables()["emails"]) == set(GOLDEN)


def test_an_interrupted_promotion_is_completed_on_opening(spark, scratch, place, monkeypatch):
    jobs.load_warehouse(spark, delivery(spark, f"{scratch}/all", GOLDEN), **place)
    wh = Warehouse(spark, **place)
    emails, users = (wh.source_tables()[name] for name in ("emails", "users"))
    monkeypatch.setattr(Warehouse, "_point_at_versions", lambda self: None)
    wh.replace_tables({"emails": emails.limit(1), "users": users.limit(1)})
    assert wh.source_tables()["emails"].count() == len(GOLDEN)
    monkeypatch.undo()
    wh.create()
    assert [df.count() for df in wh.source_tables().values()] == [1, 1]
