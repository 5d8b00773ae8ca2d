"""A caller's own columns survive every operator and stage. All texts are made up for the tests."""

import pytest

import corpus_pipeline
from mailyard.llm import languages, packing, sharding, simhash, substrings

OWN = ["_id", "_key", "_kept", "_rank", "_item", "_group", "n_words", "score", "row", "text_key", "a.b"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["some words here", "some words here", "other text", None, " ".join(f"w{i}" for i in range(60))]
    rows = [(i, text, "en", *[f"{name} {i}" for name in OWN]) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ["doc_id", "text", "lang", *OWN])


def own(df, n):
    """The rows' numbers, if all own columns still hold what they held; ``n``: columns that are replaced."""
    rows = df.collect()
    for r in rows:
        assert all(r[name] == f"{name} {r.doc_id}" for name in OWN if name not in n), r
    return sorted(r.doc_id for r in rows)


def test_operators_keep_own_columns(docs):
    assert own(substrings.remove_repeats(docs), ["n_words"]) == [0, 1, 2, 3, 4]
    assert own(simhash.without_near_duplicates(docs), []) == [0, 2, 3, 4]
    assert own(packing.pack(docs.selectExpr("*", "5 as length")), []) == [0, 1, 2, 3, 4]
    assert own(sharding.shard(docs.selectExpr("*", "5 as size"), "text", "size", shards=2), []) == [0, 1, 2, 3, 4]
    found = languages.identify(docs, languages.fit(docs), ["doc_id", "score"])
    assert found.columns == ["doc_id", "score", "lang_pred", "score", "spans"] and found.count() == 5


def test_stages_keep_own_columns(spark, docs, scratch):
    spark.createDataFrame([(1, "quite another passage of text")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch)
        assert set(docs.columns) <= set(found.columns) and own(found, [])
