"""Batch encoding gives the ids that the vocabulary file gives for each whole text."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mailyard.llm import tokens

#: Made up for the test: white space, marks, scripts and special-token strings in odd places.
ODD = [
    "", " ", "\n", "  a b", "a ", "a\n\nb", "a\tb  c\n", "a   b c", "x\x02y z", "a\t\t b", "a\r\nb\r\n", "a b",
    "Ünï 'tis don't we're it's 12 34.5 ... ,a", "日本 語 ΟΔΟΣ ΣΑΣ", "<|endoftext|> a", "é é ́x", "İstanbul ǅ ß SS",
    "<|endoftext|>", "a<|endoftext|>b.<|startoftext|>", "a  <|endoftext|>  b \n<|endoftext|><|endoftext|>\n", "<|EndOfText|> <|endoftext |>",
    "e<|endoftext|>\u0301x 're<|endoftext|>'re", "a.b,c a.. b.,", "The cat. the Cat, THE cat", None,
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_whole_text_encoding(name):
    spec = tokens.tokenizer_spec(name)
    plain = Tokenizer.from_str(spec)
    texts = ODD + [" ".join(t or "" for t in ODD)] * 2
    parts = list(tokens.encoder(spec).encode(pa.array(texts)))
    counts, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
    found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
