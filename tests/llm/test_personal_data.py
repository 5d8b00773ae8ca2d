"""Personal data against Python's own pattern search. All names, numbers and addresses are made up for the tests."""

import random
import re

import pytest

from mailyard.llm import jobs, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def passes(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def spans(text):
    return [
        (number, m.start(), m.end())
        for number, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "")
        if passes(kind, m.group())
    ]


def search(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "own") for i, t in enumerate(texts)], "doc_id long, text string, row int, spans string")
    found = personal_data.find(docs, ["doc_id", "row", "spans"]).collect()
    return {r.row.doc_id: ([tuple(s) for s in r.standard], [tuple(s) for s in r["all"]]) for r in found}


def test_standard_forms_equal_a_plain_search(spark):
    chance = random.Random(4)
    parts = ["a@b.co", "x.y_z@m-1.example.com", "@", ".", "_", "10.0.0.255", "1.2.3.256", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "+", "-", " "]
    parts += ["4111-1111-1111-1112", "+44 (20) 7946-0000", "7", "(020) 794-6000", "joe (at) mail.org", "1:2:3:4:5:6:7:8", "4111.1111.1111.1111", "é🍷", "\n"]
    texts = ["".join(chance.choice(parts) for _ in range(chance.randint(1, 14))) for _ in range(1500)]
    texts += [None, "", "joe@mail.example.com, " * 3000]
    found = search(spark, texts)
    for i, text in enumerate(texts):
        assert found[i][0] == spans(text), text
        assert set(found[i][0]) <= set(found[i][1])


def test_long_runs_take_linear_time(spark):
    texts = ["a" * 300_000, "1" * 300_000, "1 " * 100_000, "1." * 100_000, "a@b" + ".c" * 100_000, "joe@mail.example.com, " * 30_000]
    found = search(spark, texts)
    assert [len(found[i][0]) for i in range(len(texts))] == [0, 0, 0, 25_000, 1, 30_000]
    assert found[4][0] == [(0, 0, 200_003)] and found[5][0][-1] == (0, 22 * 29_999, 22 * 29_999 + 20)


def test_other_forms_need_support(spark):
    known = ["Call me: +1 (212) 555-0100.", "Mail joe@mail.example.com", "pay with card 4111 1111 1111 1111 now"] * 20
    phone, email = "Please call (212) 555-0100 today.", "My mail: joe (at) mail.example.com"
    number, card = "Order 212 555 0100 has left", "the number 4111 1111 1111 1112 is no card"
    found = search(spark, [*known, phone, email, number, card])
    assert found[60][1] == [(3, 12, 26)] and found[61][1] == [(0, 9, 34)]
    assert found[62][1] == found[63][1] == []


def test_reliable_labelers_are_recognised():
    chance = random.Random(1)
    right = [0.95, 0.6, 0.8, 0.5, 0.7]
    counts = {}
    for _ in range(4000):
        true = chance.random() < 0.4
        votes = tuple(1 if (chance.random() < p) == true else -1 for p in right)
        counts[votes] = counts.get(votes, 0) + 1
    odds = personal_data.reliabilities([((0, True), votes, n) for votes, n in counts.items()])
    trust = [odds[0, i, 1] - odds[0, i, -1] for i in range(5)]
    assert trust[0] > trust[2] > trust[4] > trust[1] > trust[3] and abs(trust[3]) < 0.4


@pytest.mark.parametrize("texts", [[], [None], ["nothing here"]])
def test_texts_without_personal_data(spark, texts):
    assert search(spark, texts) == {i: ([], []) for i in range(len(texts))}


def test_counts_are_per_kind(spark, scratch):
    texts = ["+44 20 7946 0000", "10.0.0.1 and 10.0.0.2, a@b.co, 4111 1111 1111 1111, c@d.org", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in jobs.personal_data_spans(spark, scratch).collect()}
    assert found == {0: (0, 0, 0, 1), 1: (2, 2, 1, 0), 2: (0, 0, 0, 0)}
