import datetime as dt

import pytest

from golden import GOLDEN
from conftest import mail_rows
from mailyard.operators import directory as U
from mailyard.operators import messages as M
from mailyard.operators import quality as Q
from mailyard.operators import reports as R
from mailyard.sources.mailbox import scan_mailbox


@pytest.fixture(scope="module")
def golden(spark):
    files = scan_mailbox(mail_rows(spark, GOLDEN))
    emails = M.emails_table(files).cache()
    landing = U.message_users(emails).cache()
    users = U.users_table(landing).cache()
    return files, emails, landing, users


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def test_emails_rows(golden):
    _, emails, _, _ = golden
    got = {r.source_folder: r for r in emails.collect()}
    assert set(got) == set(GOLDEN)
    r1, r2, r3, r4 = (got[p] for p in ["ann/inbox/1.", "ann/_sent/2.", "ann/inbox/3.", "cy/inbox/4."])
    assert [r.message_id for r in (r1, r2, r3, r4)] == ["1100", "2100", "3100", "4100"]
    assert r1.date == dt.datetime(2001, 5, 14, 23, 39)
    assert r2.date == dt.datetime(2001, 10, 28, 7, 30)
    assert r3.date == dt.datetime(2002, 1, 1, 4, 0)
    assert r4.date == dt.datetime(2001, 12, 31, 21, 30)
    assert [r.sender_name for r in (r1, r2, r3, r4)] == ["Ann Le", "Ann Lee ", "Ann Lee ", "Cy Fox "]
    assert [r.is_forwarded for r in (r1, r2, r3, r4)] == [False, True, True, False]
    assert [r.chain_count for r in (r1, r2, r3, r4)] == [0, 2, 0, 1]
    assert r1.recipients == "bob@corp.example,\n\tcy@example.org"
    assert r1.recipient_names == "Bob Ray | Cy Fox "
    assert r1.body == 'Hello, "Bob"\n'
    assert r3.subject is None
    assert r2.recipient_names is None


def test_landing_users(golden):
    _, _, landing, _ = golden
    got = {(r.source_folder, r.email_address): r.user_name for r in landing.collect()}
    assert got == {
        ("ann/inbox/1.", "ann@corp.example"): "Ann Le",
        ("ann/inbox/1.", "bob@corp.example"): "Bob Ray",
        ("ann/inbox/1.", "cy@example.org"): "Cy Fox",
        ("ann/_sent/2.", "ann@corp.example"): "Ann Lee",
        ("ann/_sent/2.", "dee@corp.example"): None,
        ("ann/inbox/3.", "a.lee@corp.example"): "Ann Lee",
        ("cy/inbox/4.", "cy@example.org"): "C Fox",
        ("cy/inbox/4.", "bob@corp.example"): "Ray, Bob",
    }


def test_users_table(golden):
    _, _, _, users = golden
    got = {r.email_address: (r.user_name, r.is_employee) for r in users.collect()}
    assert got == {
        "a.lee@corp.example": ("Ann Lee", True),
        "ann@corp.example": ("Ann Lee", True),
        "bob@corp.example": ("Ray, Bob", True),
        "cy@example.org": ("Cy Fox", False),
        "dee@corp.example": (None, True),
    }
    named = {r.email_address for r in U.named_users(golden[2]).collect()}
    nameless = {r.email_address for r in U.nameless_users(golden[2]).collect()}
    assert nameless == {"dee@corp.example"}
    assert named | nameless == set(got) and not named & nameless


def test_reports(golden):
    _, emails, _, users = golden
    assert one(R.total_users(users)) == 5
    assert one(R.total_employees(users)) == 4
    assert sorted(r.email_address for r in R.duplicated_users(users).collect()) == [
        "a.lee@corp.example",
        "ann@corp.example",
    ]
    assert one(R.duplicated_name_count(users)) == 1
    assert one(R.employee_estimate(users)) == 3
    assert one(R.total_emails(emails)) == 4
    top = [(r.sender, r.emails_per_sender) for r in R.top_senders(emails).collect()]
    assert top == [("ann@corp.example", 2), ("a.lee@corp.example", 1), ("cy@example.org", 1)]
    assert one(R.chain_emails(emails)) == 2
    assert one(R.total_chain_depth(emails)) == 3
    assert one(R.forwarded_emails(emails)) == 2
    assert one(R.forward_ratio(emails)) == 0.5
    totals = R.employee_email_totals(emails, users).collect()[0]
    assert (totals.employee_emails_sent, totals.total_emails) == (3, 4)
    assert one(R.percent_internal(R.employee_email_totals(emails, users))) == 75.0
    assert one(R.orphan_senders(emails, users)) == 0


def test_results_summary(golden):
    _, emails, _, users = golden
    row = R.results_summary(emails, users).collect()[0].asDict()
    assert row == {
        "total_users": 5,
        "estimated_employees": 3,
        "total_emails": 4,
        "top_sender": "ann@corp.example",
        "email_chains": 2,
        "all_chains": 3,
        "forwarded_emails": 2,
        "percent_of_internal_emails": 75.0,
    }


def test_checks_clean(golden):
    _, emails, landing, users = golden
    assert all(r.violations == 0 for r in Q.check_not_null(emails, landing).collect())
    assert Q.check_not_null(emails, landing).count() == 9
    assert Q.check_primary_key(emails, users).count() == 0
    assert all(r.violations == 0 for r in Q.integrity_report(emails, users).collect())


def test_results_do_not_depend_on_session_time_zone(spark, golden):
    _, emails, _, _ = golden
    before = sorted(emails.select("source_folder", "date").collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        files = scan_mailbox(mail_rows(spark, GOLDEN))
        after = sorted(M.emails_table(files).select("source_folder", "date").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
