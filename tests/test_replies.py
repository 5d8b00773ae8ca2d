"""Replies and their parents, compared with a plain search over all earlier messages."""

import datetime as dt
import random

import pytest

from mailyard.operators.threads import reply_latency

SCHEMA = "source_folder string, sender string, message_id string, subject string, date timestamp_ntz"


def made_up_mail(seed: int, hours: int, size: int = 400) -> list[tuple]:
    """Made-up messages: one subject on most of them, few senders, and keys that collide."""
    rng = random.Random(seed)
    start = dt.datetime(2001, 3, 31, 20)
    return [
        (
            f"box/{i:04}",
            rng.choice(["a", "b", "b", "b", None]),
            rng.choice(["1", "2", "2", "3", None]),
            rng.choice(["Re: Meeting", "meeting", " RE: fw: meeting", "Re: other", None]),
            start + dt.timedelta(seconds=rng.randrange(hours * 360) * 10),
        )
        for i in rng.sample(range(10_000), size)
    ]


def parents(mail: list[tuple]) -> set[tuple]:
    found = set()
    for folder, sender, key, subject, date in mail:
        if not (subject or "").strip().lower().startswith("re:"):
            continue
        thread = "other" if "other" in subject else "meeting"
        earlier = [m for m in mail if thread in (m[3] or "").lower() and m[4] < date and m[1] != sender and m[2] != key]
        if earlier:
            latest = max(m[4] for m in earlier)
            parent = min(m[0] for m in earlier if m[4] == latest)
            found.add((folder, parent, thread, int((date - latest).total_seconds())))
    return found


@pytest.mark.parametrize("seed, hours, zone", [(1, 1, "UTC"), (2, 12, "America/Chicago"), (3, 2000, "UTC")])
def test_parents_equal_a_search_over_all_messages(spark, seed, hours, zone):
    mail = made_up_mail(seed, hours)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = [tuple(r) for r in reply_latency(spark.createDataFrame(mail, SCHEMA)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(found) == len(set(found))
    assert set(found) == parents(mail)


def test_no_messages(spark):
    assert reply_latency(spark.createDataFrame([], SCHEMA)).count() == 0
