"""Messages recovered from quotes, and predicted folders. All mail is made up for the tests."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from mailyard.operators import folders, recovery
from made_up_mail import in_order, messages, rows_of, table, thread

NAMES = ["Ann Lee", "Bob Ray", "Lee, Ann", "Cy", "?!"]
SUBJECTS = ["Plan", "RE: plan", "Lunch  today", None]


def quote(chance: random.Random) -> tuple[str, tuple | None]:
    """A quoted message and what must be read from it."""
    day = dt.datetime(2001, 5, 31, 23, 30) + dt.timedelta(minutes=chance.randrange(3 * 24 * 60))
    sender, to, subject = chance.choice([*NAMES, None]), chance.choice(["Dee", None]), chance.choice(SUBJECTS)
    clock = f"{(day.hour + 11) % 12 + 1}:{day:%M} {'AM' if day.hour < 12 else 'PM'}"
    sent = chance.choice([f"{day:%A, %B} {day.day}, {day.year} {clock}", f"{day:%b} {day.day} {day.year}  {clock}", "yesterday", f"May 32, 2001 {clock}"])
    lines = [f"{k}:\t{v}  " for k, v in {"From": sender, "Sent": sent, "To": to, "Subject": subject}.items() if v]
    readable = sender and sent != "yesterday" and not sent.startswith("May 32")
    key = sender and sender.lower(), day, thread({"subject": subject})
    return "-----Original Message-----\n" + "\n".join(lines) + "\n\ntext\n", (key, to) if readable else None


def test_recovered_messages_equal_a_plain_search(spark):
    chance = random.Random(6)
    rows, expected = messages(6, 200), {}
    for row in rows:
        row["date"] = dt.datetime(2001, 5, 30) + dt.timedelta(minutes=chance.randrange(6 * 24 * 60))
        row["subject"], row["x_from_h"] = chance.choice(SUBJECTS), chance.choice(["Ann B. Lee <x>", "bob ray", "Cy", "", None])
        quotes = [quote(chance) for _ in range(chance.choice([0, 0, 1, 3]))]
        row["body"], row["is_chain"] = "hello\n" + "".join(text for text, _ in quotes), bool(quotes)
        for _, found in quotes:
            if found:
                expected.setdefault(found[0], []).append((found[1], row["source_folder"]))

    def terms(text):
        return set(re.findall("[a-z]+", text.lower()))

    def archived(sender, sent_at, subject):
        return any(
            subject and thread(r) == subject and abs(r["date"] - sent_at) <= dt.timedelta(days=1)
            and r["x_from_h"] is not None and terms(sender) <= terms(r["x_from_h"])
            for r in rows
        )

    headers = spark.createDataFrame([(r["source_folder"], r["x_from_h"]) for r in rows], "source_folder string, x_from_h string")
    found = rows_of(recovery.recovered_messages(table(spark, rows).join(headers, "source_folder")))
    assert found == in_order(
        (*key, max((to for to, _ in quotes if to), default=None), len(quotes), min(path for _, path in quotes), archived(*key))
        for key, quotes in expected.items()
    )
    assert {r[-1] for r in found} == {True, False}


def test_quoted_users_equal_a_plain_search(spark):
    chance = random.Random(4)
    forms = ["Ann Lee", "Lee, Ann <ann@x>", "LEE ann [mailto:a@x]", "Bob Ray", "Cy; Ray, Bob", "?! <ann lee>", "", None]
    rows, blocks = messages(4, 150), {}
    for row in rows:
        row["x_from_h"] = chance.choice([*forms[:4], "cy", "", None])
        row["sender"] = chance.choice([" ann@corp.example", "ann@corp.example", "bob@corp.example", "cy@x.example", " ", None])
        quotes = [(chance.choice(forms[:4] + forms[5:]), chance.choice(forms)) for _ in range(chance.choice([0, 1, 2]))]
        text = [f"\nFrom: {a or ''}\r\nTo:\t{b or ''}\nTo: Zed\n\nFrom: Zed\n" for a, b in quotes]
        row["is_chain"], row["body"] = bool(quotes), "From: Zed\n" + "".join("-----Original Message-----" + t for t in text)
        blocks[row["source_folder"]] = quotes

    def person(name):
        return " ".join(sorted(set(re.findall("[a-z]+", re.split(r"[<\[]", name or "")[0].lower()))))

    named, linked = {}, {}
    for path, quotes in blocks.items():
        for sender, to in quotes:
            for who in {person(name) for name in [sender, *(to or "").split(";")]} - {""}:
                named.setdefault(who, []).append(path)
    for row in rows:
        if (row["sender"] or "").strip():
            linked.setdefault(person(row["x_from_h"]), []).append(row["sender"].strip())
    expected = []
    for who, paths in named.items():
        known = linked.get(who, [])
        best = min(set(known), key=lambda a: (-known.count(a), a), default=None)
        expected.append((who, len(paths), min(paths), len(set(known)), best))
    headers = spark.createDataFrame([(r["source_folder"], r["x_from_h"]) for r in rows], "source_folder string, x_from_h string")
    assert rows_of(recovery.quoted_users(table(spark, rows).join(headers, "source_folder"))) == in_order(expected)
    assert {who for who, *_ in expected} == {"ann lee", "bob ray", "cy"}


def test_folders_are_learned_from_filed_mail(spark, scratch):
    rows = messages(8, 400)
    for i, row in enumerate(rows):
        owner = row["source_folder"].split("/")[0]
        sent = i % 3 == 0
        row["sender"] = f"{owner}@corp.example" if sent else "eve@other.example"
        row["subject"] = row["subject"] if i % 2 else "Budget figures"
        row["source_folder"] = f"{owner}/{'sent' if sent else 'inbox' if i % 2 else 'inbox/money'}/{i}."
    filed, later = table(spark, rows[:300]), table(spark, rows[300:])
    folders.train(filed, f"{scratch}/model")
    found = folders.predict(later, f"{scratch}/model").collect()
    assert len(found) == 100 and sum(r.folder == r.predicted_folder for r in found) >= 95
    assert {r.folder for r in found} == {"sent", "inbox", "inbox/money"}
    paths = spark.createDataFrame([("a/b/c/1.",), ("a/1.",), ("1.",)], "path string")
    assert [r[0] for r in paths.select(folders.folder(F.col("path"))).collect()] == ["b/c", "", ""]
