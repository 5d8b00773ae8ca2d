"""Token ids for batches of whole texts, from public BPE vocabulary files.

Two kinds of file are read, both in the JSON format of the ``tokenizers``
library:

* Byte-level files keep white space. Their vocabulary is handed to
  ``tiktoken``, which gives the same ids about ten times faster.
* Word-level files drop white space, so the ids of a text are the ids of its
  words joined together. Arrow numbers the distinct words of a batch, the
  ``tokenizers`` library encodes those that are new to the worker, and numpy
  gathers the ids of every text.
"""

from __future__ import annotations

import json
import os
import re
import sys
import types
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are encoded in slices of about this many UTF-8 bytes.
SLICE_BYTES = 8 << 20
#: Words kept per worker process; the store starts anew when it is full.
KEPT_WORDS = 1_000_000

#: How byte-level files split a text before merging.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Latin letters that NFC leaves alone, then ASCII punctuation without the apostrophe of contractions.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The JSON text of vocabulary file ``name`` in ``folder`` (default: ``TOKENIZER_DIR``).

    Read where the job is planned and sent with the tasks, so executors need
    no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoder(spec: str) -> ByteEncoder | WordEncoder:
    """The encoder for a vocabulary file's JSON text."""
    return ByteEncoder(spec) if (json.loads(spec)["pre_tokenizer"] or {}).get("use_regex") else WordEncoder(spec)


def vocabulary_size(spec: str) -> int:
    """One more than the largest id of a vocabulary file."""
    file = json.loads(spec)
    return 1 + max([*file["model"]["vocab"].values(), *(token["id"] for token in file["added_tokens"])])


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes every byte as one printable character."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def byte_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``values`` in order, in slices of about ``limit`` bytes and one value at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(values):
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield values[at:to]
        at = to


def joined_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all binary ``values`` as one view, and where each begins and ends. NULL is empty."""
    wide = pa.types.is_large_binary(values.type) or pa.types.is_large_string(values.type)
    _, ends, data = values.buffers()
    if not len(values) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    ends = np.frombuffer(ends, np.int64 if wide else np.int32)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends.astype(np.int64) - ends[0]


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The opposite: one binary value between each two ``bounds``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


class _Sliced:
    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice of ``texts`` in order: ids per text, and all ids joined. NULL is empty."""
        for part in byte_slices(pc.fill_null(texts.cast(pa.large_string()), "")):
            yield self.slice(part)


class ByteEncoder(_Sliced):
    """Encodes texts with a byte-level file. Strings of added tokens get the ids that the file gives them."""

    def __init__(self, spec: str):
        import tiktoken

        back = {letter: byte for byte, letter in _byte_letters().items()}
        special = {t["content"]: t["id"] for t in json.loads(spec)["added_tokens"]}
        ranks = {
            bytes(map(back.__getitem__, word)): i
            for word, i in json.loads(spec)["model"]["vocab"].items()
            if word not in special
        }
        self.spec = spec
        self.coder = tiktoken.Encoding("own", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self.coder.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space too long for tiktoken's patterns
            from tokenizers import Tokenizer

            return np.array(Tokenizer.from_str(self.spec).encode(text, add_special_tokens=False).ids, np.uint32)

    def slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = list(map(self._ids, texts.to_pylist()))
        return np.fromiter(map(len, ids), np.int64, len(ids)), np.concatenate(ids) if ids else np.empty(0, np.uint32)


class WordEncoder(_Sliced):
    """Encodes texts with a file that lower-cases and drops white space. Its added tokens hold none, so each stays in one word."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.marks = {"": b""}
        self.words = _kept(str(hash(spec)))

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids if text else [], "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        """The ids of one word, as little-endian 32-bit numbers."""
        plain = _PLAIN.fullmatch(word)
        if not plain:
            return self._ids(word)
        core = plain[1].lower()
        ids = self.words.get(core)
        if ids is None:
            found = self.model.tokenize(core.encode().decode("latin-1").translate(self.letters))
            ids = self.words[core] = pack(f"<{len(found)}I", *[t.id for t in found])
        mark = self.marks.get(plain[2])
        if mark is None:
            mark = self.marks[plain[2]] = self._ids(plain[2])
        return ids + mark

    def slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = lists.flatten().dictionary_encode()
        distinct, index = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        ids = list(map(self.words.get, distinct))
        for i, found in enumerate(ids):
            if found is None:
                ids[i] = self.words[distinct[i]] = self._word(distinct[i])
        counts = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        pool = np.frombuffer(b"".join(ids), "<u4")
        per_word = counts[index]
        ends = np.concatenate([[0], np.cumsum(per_word)]).astype(np.int32)
        starts = (np.cumsum(counts, dtype=np.int32) - counts)[index] - ends[:-1]
        flat = pool[np.repeat(starts, per_word) + np.arange(ends[-1], dtype=np.int32)]
        offsets = lists.offsets.to_numpy()
        return np.diff(ends[offsets - offsets[0]]).astype(np.int64), flat


def _kept(key: str) -> dict[str, bytes]:
    """Words encoded so far by this process; reused workers keep them between tasks."""
    module = sys.modules.setdefault("_kept_token_words", types.ModuleType("_kept_token_words"))
    if getattr(module, "key", None) != key:
        module.key, module.words = key, {}
    return module.words
