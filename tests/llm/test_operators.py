"""Operators against plain Python on small rows, odd ones among them. All texts are made up for the tests."""

import itertools
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mailyard.llm import components, decontamination, fingerprints, languages, packing, pages
from mailyard.llm import sharding, simhash, substrings, token_counts, token_files, tokens

DOCS = "doc_id long, text string, lang string, length int, id int"
CHANCE = random.Random(5)
WORDS = ["".join(CHANCE.choice("abcdefgh") for _ in range(CHANCE.randint(1, 7))) for _ in range(300)]


def prose(n, seed=0):
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    passage = prose(70, 1)
    texts = [
        None, "", "  \n ", "one", "one", "!!! 12 ...", prose(30, 2), prose(400, 3), prose(400, 3),
        prose(20, 4) + "\n" + passage + " " + prose(20, 5), prose(9, 6) + " " + passage, passage, prose(3000, 7), "x" * 5000,
        prose(200, 8) + " extra words", prose(200, 8),
    ]
    ids = [*range(10, 10 + len(texts)), None, None, 17]
    texts += [prose(60, 9), prose(60, 9), prose(400, 3)]
    return [(i, t, None if i and i % 4 == 0 else "aa", 1, 2) for i, t in zip(ids, texts, strict=True)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_packing_places_every_piece_once(docs, rows, empty):
    spec = tokens.tokenizer_spec("byte_bpe_50k.json")
    packed = packing.pack(packing.token_pieces(docs, spec, 64), 64).collect()
    spans = defaultdict(list)
    for r in packed:
        spans[r.sequence_id].append((r.offset, r.length))
    for places in spans.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert {r.doc_id for r in packed} == {r[0] for r in rows}
    assert all(r.length == 64 for r in packed if r.piece)
    assert packing.pack(packing.token_pieces(empty, spec)).count() == 0


def test_lengths_that_fit_nowhere_stay_unplaced(spark):
    rows = spark.createDataFrame([(1, 5), (2, None), (3, 0), (4, 99), (5, 5)], "doc_id long, length long")
    found = {r.doc_id: r.sequence_id for r in packing.pack(rows, 10).collect()}
    assert found[1] == found[5] is not None and found[2] is found[3] is found[4] is None


def fewest(lengths, capacity):
    """Brute force: the least number of sequences."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j in range(len(rooms)):
            if rooms[j] >= lengths[i]:
                place(i + 1, rooms[:j] + [rooms[j] - lengths[i]] + rooms[j + 1 :])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_dominance_reduction_never_costs_a_sequence():
    for seed in range(60):
        chance = random.Random(seed)
        lengths = sorted((chance.randint(1, 20) for _ in range(9)), reverse=True)
        left = {n: lengths.count(n) for n in lengths}
        fixed = sum(times for _, times in packing._dominating(left, 20))
        rest = [n for n, count in left.items() for _ in range(count)]
        assert fixed + fewest(sorted(rest, reverse=True), 20) == fewest(lengths, 20)


def test_token_files_return_every_id(spark, docs, rows, empty, scratch):
    spec = tokens.tokenizer_spec("word_bpe_49k.json")
    token_files.write_token_files(docs, spec, f"{scratch}/a")
    found = sorted(token_files.read_token_files(spark, f"{scratch}/a").collect(), key=lambda r: (r.start, r.n_tokens))
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    plain = tokens.encoder(spec).tokenizer
    expected = [(r[0], (*plain.encode(r[1] or "", add_special_tokens=False).ids, 2)) for r in rows]
    got = [(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found]
    order = lambda x: (x[0] or -1, x[1])
    assert sorted(got, key=order) == sorted(expected, key=order)
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in found)
    token_files.write_token_files(empty, spec, f"{scratch}/b")
    assert token_files.read_token_files(spark, f"{scratch}/b").count() == 0


def test_variable_length_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7, 9], np.uint32)
    assert token_files.unpack_values(*token_files.pack_values(values))[:9].tolist() == values.tolist()


def test_context_limits(docs, rows):
    spec = tokens.tokenizer_spec("byte_bpe_50k.json")
    lengths = [len(ids) for r in rows for ids in [tokens.encoder(spec).coder.encode_ordinary(r[1] or "")]]
    for r in token_counts.context_limits(token_counts.length_histogram(docs, spec)).collect():
        assert r.tokens_within == sum(min(n, r.context_limit) for n in lengths)
        assert r.longer == sum(n > r.context_limit for n in lengths)


def test_shards_keep_equal_texts_together(docs, empty):
    found = sharding.shard_documents(docs, 3).collect()
    assert len({(r.text_crc32, r.shard) for r in found}) == len({r.text_crc32 for r in found})
    for number in {r.shard for r in found}:
        assert sorted(r.slot for r in found if r.shard == number) == list(range(sum(r.shard == number for r in found)))
    assert sharding.shard_documents(empty).count() == 0


@pytest.mark.parametrize("capacity", [200, 400])
def test_many_small_groups_fill_shards_of_fixed_capacity(spark, capacity):
    groups = spark.range(30_000).select("id", (F.col("id") % 60 + 1).alias("size"))
    found = sharding.shard(groups, "id", "size", capacity=capacity).groupBy("shard").agg(F.sum("size").alias("size")).collect()
    total = sum(r.size for r in found)
    assert total == 915_000 and max(r.size for r in found) <= capacity
    assert len(found) <= 1.01 * total / capacity + 1


def test_best_fit_takes_the_tightest_room():
    chance = random.Random(3)
    sizes = [chance.randint(1, 50) for _ in range(300)]
    rooms = []
    for size in sorted(sizes, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= size]
        i = min(fits, key=lambda i: (rooms[i], i)) if fits else len(rooms)
        rooms[i:] = [rooms[i] - size, *rooms[i + 1 :]] if fits else [60 - size]
    shards, used = sharding.best_fit_decreasing(sizes, 60)
    left = [60 - sum(s for s, at in zip(sizes, shards, strict=True) if at == i) for i in range(used)]
    assert sorted(left) == sorted(rooms)


def slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, rows, empty):
    prints = [(r[0], slow_simhash(r[1])) for r in rows]
    group = list(range(len(prints)))
    for _ in prints:
        for i, (_, a) in enumerate(prints):
            for j, (_, b) in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    least = [min((prints[j][0] for j in range(len(prints)) if group[j] == g and prints[j][0]), default=None) for g in group]
    expected = sorted((i or 0, f"{p:016x}", c or 0) for (i, p), c in zip(prints, least, strict=True))
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.fingerprint, r.component_id or 0) for r in found) == expected
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(empty).count() == 0


def test_ball_hashing_finds_every_pair(spark):
    chance = random.Random(1)
    values = [chance.getrandbits(63) for _ in range(50)]
    values += [v ^ 1 << chance.randrange(63) ^ 1 << chance.randrange(63) for v in values]
    frame = spark.createDataFrame([(v,) for v in set(values)], "simhash long")
    roots = {r.node: r.root for r in components.components(simhash.links(frame)).collect()}
    for a in values:
        for b in values:
            if 0 < (a ^ b).bit_count() <= 2:
                assert roots[a] == roots[b]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components.components(edges).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_repeats_are_cut_where_a_smaller_id_has_them(docs, rows, empty):
    first, last = {}, substrings.LAST
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")
    for doc_id, text, *_ in rows:
        words = split(text)
        for i in range(len(words) - 49):
            key = tuple(words[i : i + 50])
            first[key] = min(first.get(key, last), last if doc_id is None else doc_id)
    expected = []
    for doc_id, text, *_ in rows:
        words = split(text)
        gone = set()
        for i in range(len(words) - 49):
            if first[tuple(words[i : i + 50])] < (last if doc_id is None else doc_id):
                gone |= set(range(i, i + 50))
        expected.append((doc_id or 0, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = substrings.remove_repeats(docs)
    assert found.columns == [*docs.columns, "n_words", "n_removed"]
    got = [(r.doc_id or 0, r.n_words, r.n_removed, " ".join(split(r.text))) for r in found.collect()]
    assert sorted(got) == sorted(expected) and sum(x[2] for x in got) > 500
    assert substrings.remove_repeats(empty).count() == 0


def test_benchmark_passages_with_replaced_words(spark, empty):
    item = prose(40, 50).split()
    replaced = lambda every: " ".join("zzz" if i % every == 0 else w.upper() + "," for i, w in enumerate(item))
    texts = [prose(300, 51), prose(50, 52) + " " + " ".join(item), replaced(4), prose(9, 53) + "\n" + replaced(7), " ".join(item[:9]), None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "short one"), (None, texts[0])], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(docs, items).collect()}
    assert set(found) == {(1, 1), (2, 1), (3, 1)}
    assert (found[1, 1].first_word, found[1, 1].matched_words) == (50, 40)
    assert decontamination.contaminated(empty, items).count() == 0


def test_benchmark_passages_with_any_quarter_of_the_words_replaced(spark):
    # Made up for the test: one item of each length, and a document for every choice of replaced words.
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(7, 14)}
    texts = []
    for n, words in items.items():
        for gone in itertools.chain.from_iterable(itertools.combinations(range(n), k) for k in range(n // 4 + 1)):
            texts.append((n, " ".join(["before", *("other" if i in gone else word for i, word in enumerate(words)), "after"])))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(i, n, 1) for i, (n, _) in enumerate(texts)}


def test_winnowing_keeps_the_rightmost_least_hash(docs):
    rows = fingerprints.winnow(docs.withColumn("marks", F.lit(1)), "text", "marks", group=2, window=5)
    one = fingerprints.winnow(docs, "text", "every", group=2, window=1).select("doc_id", "text", "every")
    every = {(r.doc_id, r.text): r.every for r in one.collect()}
    for r in rows.select("doc_id", "text", "marks", fingerprints.mark_places("marks").alias("places")).collect():
        hashes = every[r.doc_id, r.text]
        windows = [hashes[i : i + 5] for i in range(max(1, len(hashes) - 4))] if hashes else []
        # The least mark is the least hash, and of equal hashes the one with the greatest place.
        assert r.marks == list(dict.fromkeys(min(w) for w in windows))
        assert [(1 << 31) - 1 - (m & (1 << 31) - 1) for m in r.marks] == r.places


def test_languages(spark, empty):
    syllables = {"aa": "ka lo mi tu", "bb": "schr ung ein pf", "ru": "ше ни по ка"}
    def text(lang, n, seed):
        chance = random.Random(seed)
        return " ".join("".join(chance.choices(syllables[lang].split(), k=3)) for _ in range(n))
    labelled = [(text(lang, 40, i), lang) for lang in syllables for i in range(20)] + [(None, "aa"), ("ka", None)]
    model = languages.fit(spark.createDataFrame(labelled, "text string, lang string"))
    mixed = text("aa", 30, 90) + ". " + text("bb", 20, 91)
    texts = [mixed, text("ru", 3, 92), None, "", "12 !?", "—", text("bb", 2000, 93)]
    docs = spark.createDataFrame([(i, t, "q") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in languages.identify(docs, model, ["doc_id"]).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["aa", "ru", "und", "und", "und", "und", "bb"]
    assert [(s.lang, s.first_word, s.words) for s in found[0].spans] == [("aa", 0, 30), ("bb", 30, 20)]
    assert found[0].score == 0.6 and found[2].score == 0 and found[3].spans == []
    nothing = languages.fit(empty)
    assert {r.lang_pred for r in languages.identify(docs, nothing, ["doc_id"]).collect()} == {"und"}


def test_page_text(spark):
    page = (
        '<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-bar">We use cookies.</div>'
        "<article><h1>Fish &amp; chips</h1><p>First\n  part with <a href='x'>a link</a>.<p>Second<br>part.<script>var a='</p>'</script>"
        '</article><section class="comments"><p>I liked reading this a lot, thanks.</p></section><footer>&copy; Someone'
    )
    table = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "y"), (3, "u", "", "z"), (4, "u", "only text", "")], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in pages.extract(table, pages.train(pages.labelled_pages())).collect()}
    assert found == {1: "Fish & chips\nFirst part with a link.\nSecond part.", 2: "", 3: "", 4: "only text"}


def test_marginals_equal_enumeration():
    model = pages.train(pages.labelled_pages())
    nodes, _ = pages.parse("<div class=ad><p>some</p><ul><li>a</ul></div><main><p>More text here</main>")
    total, main = 0.0, [0.0] * len(nodes)
    for states in range(1 << len(nodes)):
        bits = [states >> i & 1 for i in range(len(nodes))]
        weight = 1.0
        for i, node in enumerate(nodes):
            for feature in node.features:
                weight *= model.features.get(feature, (1, 1))[bits[i]]
            if i:
                weight *= model.child[node.tag in pages._TEXT][bits[node.parent]][bits[i]]
        total += weight
        main = [m + weight * b for m, b in zip(main, bits, strict=True)]
    assert np.allclose(pages.marginals(nodes, model), np.array(main) / total)
