"""Conversations, mailbox copies, search and departments, compared with plain Python over made-up messages."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from made_up_mail import in_order, messages, received, rows_of, table, thread
from mailyard.operators import conversations as V
from mailyard.operators import edges as E
from mailyard.operators import roster as O
from mailyard.operators import search as H
from mailyard.operators.threads import dedupe_mailbox_copies, reply_latency

MAIL = messages(3)


@pytest.fixture(scope="module")
def emails(spark):
    return table(spark, MAIL).persist()


@pytest.fixture(scope="module")
def replies(emails):
    return reply_latency(emails).persist()


def test_response_rates(emails, replies):
    answered = {r.parent_folder for r in replies.collect() if r.latency_seconds <= 86_400}
    sent = defaultdict(dict)
    for m in MAIL:
        if m["sender"]:
            seen = sent[m["sender"]]
            seen[m["message_id"]] = seen.get(m["message_id"], False) or m["source_folder"] in answered
    expected = [(s, len(g), sum(g.values()), sum(g.values()) / len(g)) for s, g in sent.items()]
    assert any(row[2] for row in expected)
    assert rows_of(V.sender_response_rates(emails, replies)) == in_order(expected)


def test_participants(emails):
    parts = Counter()
    for m in MAIL:
        for role, address in {*received(m), ("from", m["sender"])}:
            if thread(m) and address:
                parts[thread(m), address, role] += 1
    people = {key[:2] for key in parts}
    expected = [(*p, *(parts[*p, role] for role in ("from", "to", "cc", "bcc"))) for p in people]
    assert rows_of(V.thread_participants(emails)) == in_order(expected)


def test_missing_copies(emails):
    sent = defaultdict(Counter)
    for m in MAIL:
        box, folder, _ = m["source_folder"].split("/")
        if folder != "inbox" and m["sender"]:
            sent[box][m["sender"].lower()] += 1
    expected = []
    for box, senders in sent.items():
        owner = min(senders, key=lambda s: (-senders[s], s))
        for key in {m["message_id"] for m in MAIL}:
            copies = [m for m in MAIL if m["message_id"] == key]
            wrote = any((m["sender"] or "").lower() == owner for m in copies)
            got = any(a.lower() == owner for m in copies for _, a in received(m))
            if (wrote or got) and not any(m["source_folder"].startswith(box + "/") for m in copies):
                expected.append((box, key, owner, wrote, len(copies), min(m["source_folder"] for m in copies)))
    assert expected
    assert rows_of(V.missing_mailbox_copies(emails)) == in_order(expected)


def test_reply_trees(emails, replies):
    parent = {r.source_folder: r.parent_folder for r in replies.collect()}
    trees = defaultdict(list)
    for m in MAIL:
        at, depth = m["source_folder"], 0
        while at in parent:
            at, depth = parent[at], depth + 1
        trees[at].append((depth, m))
    expected = []
    for root, found in trees.items():
        if len(found) > 1:
            group = [m for _, m in found]
            dates = [m["date"] for m in group]
            people = len({m["sender"] for m in group} - {None})
            expected.append((root, thread(group[0]), len(group), people, max(d for d, _ in found), min(dates), max(dates)))
    assert max(row[4] for row in expected) > 2
    assert rows_of(V.reply_trees(emails, replies)) == in_order(expected)


def test_search(spark, emails, scratch):
    H.write_index(dedupe_mailbox_copies(emails), f"{scratch}/index")
    first = {}
    for m in sorted(MAIL, key=lambda m: m["source_folder"]):
        first.setdefault(m["message_id"], m)
    words = {k: re.findall("[a-z]+", f"{m['subject'] or ''} {m['body'] or ''}".lower()) for k, m in first.items()}
    mean, scores = sum(map(len, words.values())) / len(words), Counter()
    for term in ("gas", "price"):
        n = sum(term in found for found in words.values())
        for key, found in words.items():
            f = found.count(term)
            if f:
                scores[key] += math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(found) / mean))
    expected = sorted(scores, key=lambda k: (-round(scores[k], 6), k))[:12]
    found = H.search(spark, f"{scratch}/index", "PRICE gas price", 12).collect()
    assert [r.message_id for r in found] == expected
    assert [r.score for r in found] == pytest.approx([scores[k] for k in expected])


def test_departments(spark, emails):
    utc = dt.timezone.utc
    moved = dt.datetime(2001, 2, 1, tzinfo=utc)
    start = dt.datetime(2000, 1, 1, tzinfo=utc)
    rows = [(1, "Ann@corp.example", "Gas", start, moved), (1, "ann@corp.example", "Legal", moved, None), (2, "bob@corp.example", None, start, None)]
    roster = spark.createDataFrame(rows + rows[:1], "staff_id long, email_address string, department string, valid_from timestamp, valid_to timestamp")

    def department(address, date):
        if address == "ann@corp.example":
            return "Gas" if date < dt.datetime(2001, 2, 1) else "Legal"
        return {"bob@corp.example": "unassigned", "Dee@corp.example": "internal_unmatched"}.get(address, "external")

    split = O.with_department(emails, roster)
    assert rows_of(split.select("source_folder", "department")) == in_order((m["source_folder"], department(m["sender"], m["date"])) for m in MAIL)
    assert split.drop("department").exceptAll(emails).isEmpty() and split.count() == len(MAIL)
    flows = defaultdict(list)
    for m in MAIL:
        for _, to in received(m):
            flows[m["date"].date().replace(day=1), department(m["sender"], m["date"]), department(to, m["date"])].append((m["source_folder"], m["sender"], to))
    expected = [(*k, len({f for f, _, _ in g}), len(g), len({s for _, s, _ in g} - {None}), len({t for _, _, t in g})) for k, g in flows.items()]
    assert rows_of(O.department_mail_flow(E.recipient_edges(emails), roster)) == in_order(expected)
