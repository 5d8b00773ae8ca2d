"""Random messages, made up for the tests, as plain dicts and as an ``emails`` table.

Few people, subjects and keys, so that copies, repeated recipients, self-sent
mail and missing values all occur.
"""

import datetime as dt
import random

from mailyard.schemas import EMAIL_COLUMNS, EMAILS

PEOPLE = ["ann@corp.example", "bob@corp.example", "cy@example.org", "Dee@corp.example", "eve@other.example"]
ROLES = {"to": "recipients", "cc": "copied_recipients", "bcc": "blind_copied_recipients"}


def messages(seed: int = 7, size: int = 150) -> list[dict]:
    rng = random.Random(seed)
    made = []
    for i in range(size):
        row = dict.fromkeys(EMAIL_COLUMNS)
        row["source_folder"] = f"{rng.choice(['ann', 'bob', 'cy'])}/{rng.choice(['inbox', 'sent', '_sent_mail'])}/{i}."
        row["message_id"] = str(rng.randrange(size * 2 // 3))
        row["sender"] = rng.choice([*PEOPLE, None])
        for column in ROLES.values():
            row[column] = rng.choice([None, ", ".join(rng.choices(PEOPLE, k=rng.randrange(1, 4))) + ","])
        row["subject"] = rng.choice(["Plan", "RE: plan", "fw:  Re: Plan", "Lunch  today", "re: lunch today", "Re:", None])
        row["date"] = dt.datetime(2001, 1, 1) + dt.timedelta(minutes=rng.randrange(90 * 24 * 60))
        row["body"] = rng.choice([None, "The gas, the GAS!", "price of gas", "lunch? contract's price", "x1y"])
        row["is_forwarded"] = rng.random() < 0.3
        row["chain_count"] = rng.choice([0, 0, 1, 3])
        row["is_chain"] = row["chain_count"] > 0
        made.append(row)
    return made


def table(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(row[c] for c in EMAIL_COLUMNS) for row in rows], EMAILS)


def received(row: dict) -> list[tuple[str, str]]:
    """``role, address`` of every recipient that a message names."""
    return [(role, a.strip()) for role, column in ROLES.items() for a in (row[column] or "").split(",") if a.strip()]


def thread(row: dict) -> str | None:
    words = (row["subject"] or "").lower().replace(":", ": ").split()
    while words and words[0] in ("re:", "fw:", "fwd:"):
        words.pop(0)
    return " ".join(words) or None


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def in_order(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)
