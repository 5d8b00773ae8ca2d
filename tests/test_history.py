"""Past states of the emails table. All mail is made up for the tests."""

import random

from pyspark.sql import functions as F

from conftest import mail_rows
from made_up_mail import rows_of
from mailyard.operators.history import as_of, emails_history
from mailyard.operators.messages import emails_table
from mailyard.schemas import EMAIL_COLUMNS

PATHS = ["ann/inbox/1.", "ann/inbox/2.", "bob/sent/1.", "bob/sent/2.", "stray"]


def content(chance: random.Random) -> bytes | None:
    text = "Message-ID: <{}.x@y>\nDate: Mon, 14 May 2001 16:39:00 -0700\nFrom: {}\nSubject: {}\n\n{}\n"
    message = text.format(chance.choice([1, 2]), chance.choice("ab"), chance.choice(["hi", "fw: hi"]), chance.choice(["one", "two"]))
    return chance.choice([message.encode(), message.encode(), message.encode(), message.replace("\nFrom", "\nX-Note: n\nFrom").encode(), b"", b"no head", None])


def test_every_past_state_is_the_emails_table_of_that_time(spark):
    chance = random.Random(3)
    rows = [(chance.choice(PATHS), f"2002-01-{chance.randrange(1, 25):02} 00:00:00", content(chance)) for _ in range(160)]
    rows += rows[:20]
    versions = spark.createDataFrame(rows, "path string, at string, content binary").withColumn("at", F.col("at").cast("timestamp"))
    history = emails_history(versions).cache()
    for day in (0, 1, 7, 12, 20, 28):
        time = f"2002-01-{day:02} 12:00:00" if day else "2001-12-31 12:00:00"
        files = {}
        for path, at, data in sorted(rows, key=lambda row: (row[1], row[2] is not None, row[2] or b"")):
            if at <= time and path != "stray":
                files[path] = data
        files = {path: data for path, data in files.items() if data is not None}
        expected = rows_of(emails_table(mail_rows(spark, files))) if files else []
        assert rows_of(as_of(history, time)) == expected

    periods = {}
    for row in sorted(history.collect(), key=lambda row: row.valid_from):
        earlier = periods.setdefault(row.source_folder, [])
        if earlier and earlier[-1].valid_to == row.valid_from:
            assert row.altered == ",".join(c for c in EMAIL_COLUMNS if row[c] != earlier[-1][c]) != ""
        else:
            assert row.altered is None
        earlier.append(row)
    assert all(len(found) > 3 for found in periods.values()) and len(periods) == 4
