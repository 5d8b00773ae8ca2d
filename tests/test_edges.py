import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import mail_rows
from mailyard.functions import body as B
from mailyard.functions import headers as H
from mailyard.functions.dates import utc_date
from mailyard.operators import directory as U
from mailyard.operators import messages as M
from mailyard.sources.mailbox import scan_mailbox


def single(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).collect()[0].r


@pytest.mark.parametrize(
    "header, expected",
    [
        ("4 Jan 0001 10:00:00 -0800", dt.datetime(2001, 1, 4, 18, 0)),
        ("4 Jan 99 10:00 EST", dt.datetime(1999, 1, 4, 15, 0)),
        ("31 Feb 2001 10:00:00 +0000", dt.datetime(2001, 3, 3, 10, 0)),
        ("Mon, 14 May 2001 16:39:00 -0700 (PDT)", dt.datetime(2001, 5, 14, 23, 39)),
        ("Sun, 18 Apr 1999 09:00:18 PDT", dt.datetime(1999, 4, 18, 16, 0, 18)),
        ("Thu, 1 Jul 99 21:29:30 +0530", dt.datetime(1999, 7, 1, 15, 59, 30)),
        ("5 Mar 00 02:08:17 -0800 (PST)", dt.datetime(2000, 3, 5, 10, 8, 17)),
        ("4 jan 2001 10:00:00", dt.datetime(2001, 1, 4, 10, 0)),
        ("4 Jan 2001 10:00:00 XYZ", dt.datetime(2001, 1, 4, 10, 0)),
        ("sometime TBD", None),
        ("sometime 00/00/00", None),
        ("4 Foo 2001 10:00:00 +0000", None),
        (None, None),
    ],
)
def test_utc_date(spark, header, expected):
    assert single(spark, utc_date, header) == expected


@pytest.mark.parametrize(
    "header, expected",
    [("<1-2_a@h9>", "1-2_9"), ("<1.23@x>", "123"), ("<12.3@x>", "123"), ("<007.x@y>", "007"), (None, None)],
)
def test_message_key(spark, header, expected):
    assert single(spark, H.message_key, header) == expected


@pytest.mark.parametrize(
    "header, expected",
    [
        ("Bob Ray <b>, Cy Fox <c>", "Bob Ray | Cy Fox "),
        ("Ann Lee", "Ann Le"),
        ("Ann Lee, Bob Ray", "Ann Lee, Bob Ra"),
        ("", None),
        (None, None),
        ("A <x\ny>, B <z>", "A <x\ny>, B "),
    ],
)
def test_display_names(spark, header, expected):
    assert single(spark, H.display_names, header) == expected


@pytest.mark.parametrize(
    "subject, body, expected",
    [
        ("DFW: gate 4", None, True),
        ("Forwarded by Ann", None, False),
        ("FW gate", "", False),
        (None, "see FWD: x", True),
        (None, None, False),
    ],
)
def test_forward_flag(spark, subject, body, expected):
    df = spark.createDataFrame([(subject, body)], "s string, b string")
    assert df.select(B.forward_flag(F.col("s"), F.col("b"))).collect()[0][0] is expected


@pytest.mark.parametrize(
    "body, expected",
    [
        ("----- Original Message -----", 0),
        ("-----Original Message-----Original Message-----", 1),
        ("a-----Original Message-----b-----Original Message-----", 2),
        (None, 0),
    ],
)
def test_chain_count(spark, body, expected):
    assert single(spark, B.chain_count, body) == expected


def message(headers: str, body: str = "x\n") -> str:
    # A made-up message for the tests.
    return "Message-ID: <1.2@h>\nDate: 4 Jan 2001 10:00:00 +0000\nFrom: a@x\n" + headers + "\n" + body


def parse(spark, files):
    return {r.path: r for r in M.parsed_messages(scan_mailbox(mail_rows(spark, files))).collect()}


def test_header_rules(spark):
    got = parse(
        spark,
        {
            "u/1.": "FROM: a\nFrom: b\nMessage-ID: <1@h>\nDate: 4 Jan 2001 10:00:00 +0000\n\nTo: body@x\n",
            "u/2.": message("X-To: Bob <b>\n"),
            "u/3.": "Message-ID: <3@h>\r\nDate: 4 Jan 2001 10:00:00 +0000\r\nFrom: c@x\r\nTo: a@x,\r\n\tb@x\r\n\r\nbody\r\n",
            "u/4.": message("Subject:   spaced\t\n"),
        },
    )
    assert got["u/1."].from_h == "a"
    assert got["u/1."].to_h is None
    assert got["u/1."].body == "To: body@x\n"
    assert got["u/2."].to_h is None and got["u/2."].x_to_h == "Bob <b>"
    assert got["u/3."].from_h == "c@x"
    assert got["u/3."].to_h == "a@x,\r\n\tb@x"
    assert got["u/3."].body == "body\r\n"
    assert got["u/4."].subject_h == "spaced\t"


def test_transfer_decoding(spark):
    got = parse(
        spark,
        {
            "u/b64.": message("Content-Transfer-Encoding: base64\n", "Zndk\nOiB4\n"),
            "u/qp.": message("Content-Transfer-Encoding: quoted-printable\n", "fwd=3A x=\nyz =E9\n"),
            "u/plain.": message("", "caf\xe9\n"),
        },
    )
    assert got["u/b64."].body == "fwd: x"
    assert got["u/b64."].is_forwarded
    assert got["u/qp."].body == "fwd: xyz \xe9\n"
    assert got["u/qp."].is_forwarded
    assert got["u/plain."].body == "caf\xe9\n"


def test_rejects(spark):
    got = parse(
        spark,
        {
            "u/empty.": b"",
            "u/noid.": "Date: 4 Jan 2001 10:00:00 +0000\nFrom: a@x\n\nbody\n",
            "u/baddate.": "Message-ID: <1@h>\nDate: sometime\nFrom: a@x\n\nbody\n",
            "u/nodate.": "Message-ID: <1@h>\nFrom: a@x\n\nbody\n",
            "u/multi.": message("Content-Type: multipart/alternative; boundary=x\n"),
            "u/malformed.": message("this line is not a header\n"),
            "u/ok.": message(""),
        },
    )
    reasons = {p: r.reject_reason for p, r in got.items()}
    assert reasons == {
        "u/empty.": "empty",
        "u/noid.": "no_message_id",
        "u/baddate.": "bad_date",
        "u/nodate.": "bad_date",
        "u/multi.": "multipart",
        "u/malformed.": "malformed_head",
        "u/ok.": None,
    }


def test_file_rule_and_latest_version(spark):
    early = dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2002, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("top", early, b"x"),
        ("u/inbox/.dot", early, b"x"),
        ("u/_sent/2.", early, b"a"),
        ("u/.hid/3.", early, b"b"),
        ("u/inbox/_4", early, b""),
        ("u/1:2,S", early, b"c"),
        ("u/re.", early, b"old"),
        ("u/re.", late, b"new"),
        ("u/re.", late, b"new"),
        ("u/tie.", late, b"aa"),
        ("u/tie.", late, b"ab"),
    ]
    df = spark.createDataFrame(
        [(p, m, len(c), bytearray(c)) for p, m, c in rows],
        "path string, modified timestamp, length bigint, content binary",
    )
    got = {r.path: bytes(r.content) for r in scan_mailbox(df).collect()}
    assert got == {
        "u/_sent/2.": b"a",
        "u/.hid/3.": b"b",
        "u/inbox/_4": b"",
        "u/1:2,S": b"c",
        "u/re.": b"new",
        "u/tie.": b"ab",
    }


def test_pairing_rules(spark):
    emails = spark.createDataFrame(
        [
            ("m1", "a@x", "Ann <a>", "b@x, c@x, d@x", "B <b>, C <c>"),
            ("m2", "a@x", "From Name <a>", "a@x", "To Name <a>"),
            ("m3", "A@x", "Up <a>", "a@x", "Low <a>"),
            ("m4", "e@x", "E <e>", " , f@x", "Blank <z>, F <f>"),
        ],
        "source_folder string, sender string, sender_name string, recipients string, recipient_names string",
    ).select(
        "source_folder",
        "sender",
        "recipients",
        F.lit(None).cast("string").alias("copied_recipients"),
        F.lit(None).cast("string").alias("blind_copied_recipients"),
        "sender_name",
        "recipient_names",
        F.lit(None).cast("string").alias("copied_names"),
        F.lit(None).cast("string").alias("blind_copied_names"),
    )
    from mailyard.functions.headers import display_names

    emails = emails.withColumn("sender_name", display_names(F.col("sender_name"))).withColumn(
        "recipient_names", display_names(F.col("recipient_names"))
    )
    pairs = U.address_name_pairs(emails).where("source_folder = 'm1'").collect()
    assert [(p.ordinal, p.address) for p in pairs] == [(1, "a@x"), (2, "b@x"), (3, " c@x")]
    users = {(r.source_folder, r.email_address): r.user_name for r in U.message_users(emails).collect()}
    assert users[("m2", "a@x")] == "From Name"
    assert users[("m3", "A@x")] == "Up" and users[("m3", "a@x")] == "Low"
    assert ("m4", "") not in users and users[("m4", "f@x")] == "F"
    directory = {r.email_address for r in U.users_table(U.message_users(emails)).collect()}
    assert {"A@x", "a@x"} <= directory
