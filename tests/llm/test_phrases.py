"""Collocations against a plain count of every phrase. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from mailyard.llm import phrases


def brute_force(rows, least, contained, top):
    counts, totals = Counter(), Counter()
    for _, lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        totals[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found = []
    candidates = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= least}
    covered = Counter()
    for (lang, words), n in candidates.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = lang, words[i : i + size]
                covered[inner] = max(covered[inner], n)
    for (lang, words), a in candidates.items():
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((2000000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        if 100 * covered[lang, words] < contained * a:
            found.append((lang, -score, -a, " ".join(words).encode(), left, right, totals[lang]))
    rank, result = Counter(), []
    for lang, score, a, phrase, left, right, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            result.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return result


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(2)
    words = ["the", "The", "a", "ñu", "zé", "x-y", "of", "new", "York", "red", "wine", "🍷", " ", " "]
    joints = [" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b"]
    texts = ["".join(chance.choice(words) + chance.choice(joints) for _ in range(chance.randint(0, 80))) for _ in range(150)]
    texts += [None, "", " ", "...", "New York City " * 400, "wine", "wine"]
    return [(i, chance.choice(["en", "en", "fr", None, "und"]), text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_a_plain_count(spark, rows, top):
    docs = spark.createDataFrame([(*r, 1, "own") for r in rows], "doc_id long, lang string, text string, n int, phrase string").repartition(4)
    found = [tuple(r) for r in phrases.collocations(docs, least=5, top=top).orderBy("lang", "rank").collect()]
    assert found == brute_force(rows, 5, 80, top) and found


def test_equal_fingerprints_do_not_mix(spark, rows, monkeypatch):
    """With a fingerprint of 6 bits, nearly every phrase meets others."""
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert_few = phrases._mixed
    monkeypatch.setattr(phrases, "_mixed", lambda numbers: assert_few(numbers) & phrases.np.uint64(63))
    found = [tuple(r) for r in phrases.collocations(docs, least=5).orderBy("lang", "rank").collect()]
    assert found == brute_force(rows, 5, 80, 2000)


def test_rare_phrases_share_rows(spark):
    """Fifty thousand different words, made up for the test, are counted without a row for each."""
    fingerprints = phrases._mixed(phrases.np.arange(50_000, dtype=phrases.np.uint64) % phrases.np.uint64(49_990))
    packed = phrases._packed(fingerprints)
    assert packed.num_rows <= 1 << phrases.FIRST_BITS
    texts = spark.createDataFrame([("en", " ".join(f"w{i % 49_990}" for i in range(50_000)))], "lang string, text string")
    assert [r.n for r in phrases._counted(texts, range(1, 2), 2).collect()] == [2] * 10


def test_no_phrases(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert phrases.collocations(empty).collect() == []
    assert phrases.collocations(spark.createDataFrame([(1, "en", None)], empty.schema)).collect() == []


def test_shares_are_exact_beyond_64_bits(spark):
    row = spark.createDataFrame([(9_000_000_000_000_000_000, 9_100_000_000_000_000_000, 9_200_000_000_000_000_000)], "a long, l long, r long")
    assert row.select(phrases.score()).first()[0] == 2000000 * row.first().a // (row.first().l + row.first().r)
