"""Languages of whole texts and of the spans within them.

Every word is scored under every language by its byte trigrams. The script
that a word is written in narrows the languages it can belong to. Viterbi then
finds the best sequence of languages over the words of a text, where each
switch costs a penalty, so a text in two languages falls into two spans and a
borrowed word into none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.llm.tokens import byte_slices, joined_bytes

#: Unicode ranges of scripts; each begins and ends on a multiple of 64 code points where it matters.
SCRIPTS = {
    "latin": [(0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF)],
}
GRAMS = 1 << 16
#: Cost of a switch between two words, in units of log probability.
SWITCH = 12.0
UNKNOWN = "und"
SPAN = "struct<lang: string, first_word: int, words: int>"

_PLAIN = np.array([c | 32 if chr(c).isalpha() and c < 128 else c if c > 127 else 32 for c in range(256)], np.uint8)


#: The trigram number of three blanks, which says nothing.
_BLANKS = ((32 | 32 << 8 | 32 << 16) * 2654435761 & 0xFFFFFFFF) >> 16


def _script_of() -> np.ndarray:
    """Script number by a character's first two UTF-8 bytes; 0 for none."""
    table = np.zeros(1 << 16, np.uint8)
    for letter in range(ord("a"), ord("z") + 1):
        table[letter << 8 : letter + 1 << 8] = 1
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            for code in range(first, last + 1, 1 if first < 0x800 else 64):
                a, b, *_ = chr(code).encode("utf-8", "surrogatepass")
                table[a << 8 | b] = number
    return table


class LanguageModel(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # log probability of each trigram number under each language
    scripts: np.ndarray  # 0 where a language uses a script, else a large cost


class _Words(NamedTuple):
    """The letter runs of a batch of texts."""

    of_text: np.ndarray  # the first word of each text, and the end
    starts: np.ndarray
    scripts: np.ndarray
    grams: np.ndarray  # trigram number at every byte


def _words(texts: pa.Array, script_of: np.ndarray) -> _Words:
    raw, ends = joined_bytes(texts)
    data = np.full(len(raw) + len(texts) + 3, 32, np.uint32)  # a blank before every text, and at the end
    data[np.arange(len(raw)) + np.repeat(np.arange(1, len(texts) + 1), np.diff(ends))] = _PLAIN[raw]
    grams = (data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761) >> np.uint32(16)
    blank = data[:-2] == 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])  # the blank before a word, so grams know its edge
    scripts = script_of[data[:-2] << 8 | data[1:-1]]
    scripts = np.maximum.reduceat(scripts, starts) if len(starts) else scripts[:0]
    return _Words(np.searchsorted(starts, ends + np.arange(len(ends))), starts, scripts, grams)


def _lettered(texts: pa.Array) -> pa.Array:
    """``texts``, empty where they have no letter."""
    lettered = pc.match_substring_regex(texts, "[A-Za-z]").to_numpy(zero_copy_only=False).copy()
    for i in np.flatnonzero(~lettered):
        lettered[i] = any(map(str.isalpha, texts[int(i)].as_py()))
    return pc.if_else(pa.array(lettered), texts, pa.scalar("", texts.type))


def _rows_and_texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of the batches with their texts, so that word scores take bounded memory."""
    for batch in batches:
        at = 0
        for part in byte_slices(batch.column(column)):
            yield batch.slice(at, len(part)), _lettered(part.fill_null(""))
            at += len(part)


def fit(labelled: DataFrame, most: int = 2000, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn trigrams and scripts from about ``most`` texts of each language.

    Where a language has more, those with the least hash are taken, whole.
    Rows without text or language teach nothing. The model has one entry per
    language and trigram number, however large the input.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    shares = {r.lang: min(1.0, most / r.n) for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(shares)
    script_of = _script_of()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for name in set(langs):
                total = seen.setdefault(name, np.zeros(GRAMS + 256, np.int64))
                for part in byte_slices(batch.column(0).filter(pa.array(langs == name))):
                    words = _words(part, script_of)
                    total += np.bincount(words.grams, minlength=GRAMS + 256)
                    total[GRAMS:] += np.bincount(words.scripts, minlength=256)
        for name, total in seen.items():
            found = np.flatnonzero(total)
            columns = [pa.array([name] * len(found)), pa.array(found, pa.int32()), pa.array(total[found])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    share = F.coalesce(*[F.when(F.col("lang") == name, F.lit(x)) for name, x in shares.items()], F.lit(0.0))
    counted = rows.where(place < share).mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = np.zeros((GRAMS + 256, max(1, len(languages))))
    for row in counted.toPandas().itertuples() if languages else ():
        table[row.gram, languages.index(row.lang)] = row.n
    grams = table[:GRAMS] + 0.5
    grams[_BLANKS] = 0.5
    written = table[GRAMS:]
    used = written >= 0.01 * written.sum(axis=0)
    used[0] = True
    used[~used.any(axis=1)] = True  # a script that no language uses rules none out
    grams = np.log(grams / grams.sum(axis=0))
    grams[_BLANKS] = 0
    return LanguageModel(languages, grams.astype(np.float32), np.where(used, 0, -1e4).astype(np.float32))


def viterbi(scores: np.ndarray, of_text: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language of every word. ``scores``: by word and language; ``of_text``: where texts begin, and the end.

    All texts of the batch advance together, one word a step.
    """
    sizes = np.diff(of_text)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = of_text[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
    best = np.zeros((len(sizes), scores.shape[1]), np.float32)
    stayed = np.empty(scores.shape, bool)
    number = np.min_scalar_type(max(1, scores.shape[1]))
    came = np.empty(len(scores), number)
    for step, n in enumerate(active):
        at, now = first[:n] + step, best[:n]
        top = now.argmax(axis=1)
        moved = now[np.arange(n), top][:, None] - switch
        came[at], stayed[at] = top, now >= moved
        now -= now.max(axis=1, keepdims=True)  # only differences matter; keeps long texts exact
        np.maximum(now, -switch, out=now)
        now += scores[at]
    path, state = np.empty(len(scores), number), best.argmax(axis=1).astype(number)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at, now = first[:n] + step, state[:n]
        path[at] = now
        state[:n] = np.where(stayed[at, now], now, came[at])
    return path


def identify(docs: DataFrame, model: LanguageModel, keys: list[str | Column], text: str = "text") -> DataFrame:
    """``keys``, ``lang_pred``, ``score`` and ``spans`` for every row.

    ``lang_pred`` has most of the text's words, ``score`` is their share. Texts
    that are NULL or have no letter get ``und``, score 0 and no spans, and so
    does every text if the model knows no language. ``spans`` cover the words
    (runs of letters) in order.
    """
    keyed = docs.select(*keys, F.col(text).cast("string").alias("_text"))
    names = [f"key{i}" for i in range(len(keyed.columns) - 1)]  # own names may be those of the new columns
    script_of = _script_of()
    labels = np.array([*model.languages, UNKNOWN], object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _rows_and_texts(batches, len(names)):
            sizes, scores = [], []
            for part in byte_slices(texts, 1 << 20):
                words = _words(part, script_of)
                by_word = np.empty((len(words.starts), model.grams.shape[1]), np.float32)
                for i in range(by_word.shape[1]) if len(by_word) else ():
                    by_word[:, i] = np.add.reduceat(model.grams[:, i][words.grams], words.starts)
                by_word[words.scripts == 0] = 0
                scores.append(by_word + model.scripts[words.scripts])
                sizes.append(np.diff(words.of_text))
            of_text = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1, np.int64)
            path = viterbi(np.concatenate(scores), of_text) if scores else np.empty(0, np.uint8)
            n, total = len(texts), np.diff(of_text)
            votes = np.bincount(np.repeat(np.arange(n), total) * len(labels) + path, minlength=n * len(labels)).reshape(n, -1)
            winner = votes[:, :-1].argmax(axis=1) if model.languages else np.zeros(n, np.int64)
            known = (total > 0) & bool(model.languages)
            score = np.where(known, votes[np.arange(n), winner] / np.maximum(total, 1), 0.0)
            new = np.ones(len(path), bool)
            new[1:] = path[1:] != path[:-1]
            new[of_text[:-1][total > 0]] = True
            begins = np.flatnonzero(new)
            of_span = np.searchsorted(begins, of_text)
            text_of = np.repeat(np.arange(n), np.diff(of_span))
            fields = [
                pa.array(labels[path[begins]], pa.string()),
                pa.array(begins - of_text[text_of], pa.int32()),
                pa.array(np.diff(np.append(begins, len(path))), pa.int32()),
            ]
            spans = pa.ListArray.from_arrays(pa.array(of_span, pa.int32()), pa.StructArray.from_arrays(fields, ["lang", "first_word", "words"]))
            lang = pa.array(np.where(known, labels[winner], UNKNOWN), pa.string())
            own = [rows.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*own, lang, pa.array(score), spans], [*names, "lang_pred", "score", "spans"])

    schema = "".join(f"{name} {f.dataType.simpleString()}, " for name, f in zip(names, keyed.schema))
    found = keyed.mapInArrow(label, f"{schema}lang_pred string, score double, spans array<{SPAN}>")
    return found.toDF(*keyed.columns[:-1], "lang_pred", "score", "spans")
