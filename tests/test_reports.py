"""Reports over emails and edges, compared with plain Python over made-up messages."""

from collections import Counter, defaultdict

import pytest

from made_up_mail import in_order, messages, received, rows_of, table, thread
from mailyard.operators import edges as E
from mailyard.operators import quality as Q
from mailyard.operators import reports as R
from mailyard.operators import threads as T

MAIL = messages()
EDGES = [(m, role, to) for m in MAIL for role, to in received(m)]


@pytest.fixture(scope="module")
def emails(spark):
    return table(spark, MAIL).persist()


@pytest.fixture(scope="module")
def edges(emails):
    return E.recipient_edges(emails).persist()


def grouped(pairs) -> dict:
    """Distinct values per key."""
    found = defaultdict(set)
    for key, value in pairs:
        found[key].add(value)
    return found


def month(m):
    return m["date"].date().replace(day=1)


def test_edges(edges):
    assert rows_of(edges.select("source_folder", "role", "recipient")) == in_order((m["source_folder"], r, a) for m, r, a in EDGES)


def test_degrees(edges):
    sent = [(m, a) for m, _, a in EDGES if m["sender"]]
    out = grouped((m["sender"], a) for m, a in sent)
    out_mail = grouped((m["sender"], m["source_folder"]) for m, _ in sent)
    into = grouped((a, m["sender"]) for m, a in sent)
    in_mail = grouped((a, m["source_folder"]) for m, _, a in EDGES)
    own = Counter(a for m, a in sent if m["sender"] == a)
    expected = [(a, len(out[a]), len(out_mail[a]), len(into[a]), len(in_mail[a]), own[a]) for a in {*out, *in_mail}]
    assert rows_of(E.correspondent_degrees(edges)) == in_order(expected)


def test_mutual_correspondents_and_first_contacts(edges):
    between = [(m, a) for m, _, a in EDGES if m["sender"] and m["sender"] != a]
    weights = {pair: len(found) for pair, found in grouped(((m["sender"], a), m["source_folder"]) for m, a in between).items()}
    mutual = [(a, b, n, weights[b, a]) for (a, b), n in weights.items() if a < b and (b, a) in weights]
    assert rows_of(E.mutual_correspondents(edges)) == in_order(mutual)
    pairs, senders = {}, {}
    for m, a in sorted(between, key=lambda found: found[0]["date"]):
        pairs.setdefault((m["sender"], a), month(m))
        senders.setdefault(m["sender"], month(m))
    new_pairs, new_senders = Counter(pairs.values()), Counter(senders.values())
    assert rows_of(E.first_contact_month(edges)) == in_order((k, n, new_senders[k]) for k, n in new_pairs.items())


def test_recipient_counts(emails, edges):
    reached = grouped((a, m["source_folder"]) for m, _, a in EDGES)
    top = sorted(((a, len(found)) for a, found in reached.items()), key=lambda r: (-r[1], r[0]))
    assert [tuple(r) for r in E.top_recipients(edges, 3).collect()] == top[:3]
    assert rows_of(E.recipient_count_distribution(emails)) == in_order(Counter(len(received(m)) for m in MAIL).items())


def test_monthly_activity(emails):
    groups = defaultdict(list)
    for m in MAIL:
        groups[m["sender"], month(m)].append(m)
    expected = [(*k, len(g), len({a for m in g for _, a in received(m)}), sum(m["is_forwarded"] for m in g)) for k, g in groups.items()]
    assert rows_of(E.monthly_sender_activity(emails)) == in_order(expected)


def test_internal_share_by_month(spark, emails):
    users = spark.createDataFrame([("ann@corp.example", None, True), ("cy@example.org", None, False)], "email_address string, user_name string, is_employee boolean")
    groups = defaultdict(list)
    for m in MAIL:
        groups[month(m)].append(m)
    expected = []
    for when, g in groups.items():
        internal = sum(m["sender"] == "ann@corp.example" for m in g)
        expected.append((when, len(g), internal, sum(m["is_forwarded"] for m in g), sum(m["is_chain"] for m in g), internal / len(g) * 100.0))
    assert rows_of(R.internal_share_by_month(emails, users)) == in_order(expected)
    senders = {m["sender"] for m in MAIL if m["sender"]}
    assert R.orphan_senders(emails, users).first()[0] == len(senders - {"ann@corp.example", "cy@example.org"}) > 0


def test_weekly_profile(emails):
    cells = Counter((m["date"].isoweekday(), m["date"].hour) for m in MAIL)
    internal = Counter((m["date"].isoweekday(), m["date"].hour) for m in MAIL if "corp.example" in (m["sender"] or "").lower())
    expected = [(d, h, cells[d, h], internal[d, h]) for d in range(1, 8) for h in range(24)]
    assert rows_of(R.weekly_hour_profile(emails, "corp.example")) == in_order(expected)


def test_senders(emails):
    counts = Counter(m["sender"] for m in MAIL)
    assert rows_of(R.emails_per_sender(emails)) == in_order(counts.items())


def test_threads(emails):
    groups = defaultdict(list)
    for m in MAIL:
        if thread(m):
            groups[thread(m)].append(m)
    expected = [
        (k, len(g), len({m["sender"] for m in g} - {None}), min(m["date"] for m in g), max(m["date"] for m in g), max(m["chain_count"] for m in g))
        for k, g in groups.items()
    ]
    assert rows_of(T.subject_threads(emails)) == in_order(expected)


def test_checks_count_planted_defects(spark):
    rows = [dict(m, message_id=str(i)) for i, m in enumerate(MAIL[:10])]
    for row in rows:
        row["sender"] = "ann@corp.example"
    rows[0]["sender"] = rows[1]["date"] = rows[2]["date"] = None
    rows[4]["message_id"] = rows[5]["message_id"] = rows[6]["message_id"] = "same"
    users = spark.createDataFrame([("x", None, True), ("x", "X", False), (None, "Y", None)], "email_address string, user_name string, is_employee boolean")
    emails = table(spark, rows)
    nulls = {(r.table_name, r.column_name): r.violations for r in Q.check_not_null(emails, users).collect()}
    assert {k: n for k, n in nulls.items() if n} == {("emails", "sender"): 1, ("emails", "date"): 2, ("users", "email_address"): 1, ("users", "is_employee"): 1}
    assert len(nulls) == 9
    assert rows_of(Q.check_primary_key(emails, users)) == [("emails", "same", 3), ("users", "x", 2)]
