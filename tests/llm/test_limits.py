"""Inputs beyond the usual sizes. All texts are made up for the tests."""

import json

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from mailyard.llm import decontamination, languages, token_files, tokens


@pytest.mark.parametrize("blank", [" ", "\t", "\n"])
def test_long_white_space_is_encoded(blank):
    spec = tokens.tokenizer_spec("byte_bpe_50k.json")
    texts = ["a" + blank * 1_000_000 + "b", "next"]
    (sizes, ids), *more = tokens.encoder(spec).encode(pa.array(texts))
    expected = [e.ids for e in Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)]
    assert ids[: sizes[0]].tolist() == expected[0]
    assert sum(len(i) for _, i in more) + len(ids) == sum(map(len, expected))


def test_token_files_hold_large_vocabularies(spark, scratch):
    spec = json.loads(tokens.tokenizer_spec("word_bpe_49k.json"))
    vocabulary = spec["model"]["vocab"]
    vocabulary["the</w>"] = 70_000
    docs = spark.createDataFrame([(1, "the"), (2, "a the")], "doc_id long, text string")
    token_files.write_token_files(docs, json.dumps(spec), f"{scratch}/files")
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_token_files(spark, f"{scratch}/files").collect()}
    assert found == {1: [70_000, 2], 2: [vocabulary["a</w>"], 70_000, 2]}


def test_viterbi_tells_apart_300_languages():
    scores = np.zeros((6, 300), np.float32)
    scores[:3, 280] = scores[3:, 299] = 50
    assert languages.viterbi(scores, np.array([0, 6])).tolist() == [280] * 3 + [299] * 3


def test_short_items_are_found_word_for_word(spark):
    items = [(1, "Blue whales sing"), (2, "one two three four five six"), (3, "of the")]
    texts = [(1, "they say blue whales, sing!"), (2, "one two three four five seven"), (3, "x one two three four five six"), (4, "out of the box, blue whales")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found.collect()) == [(1, 1, 2), (3, 2, 1)]


def test_a_corpus_without_languages_is_kept(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 ...", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.in_a_known_language(spark, docs, "").collect()] == [1]
