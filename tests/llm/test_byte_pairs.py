"""Byte-level BPE against the tiktoken library, and decoding back to the text."""

from __future__ import annotations

import os
import random
import unicodedata

import numpy as np
import pytest
import tiktoken

from alertlake.llm import byte_pairs
from tests.llm.rows import documents, frame, with_repeats

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def path(name: str = "byte_bpe_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library(coder: byte_pairs.BytePairs) -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})


def random_texts(n: int) -> list[str]:
    """Letters of all scripts, spaces of all kinds, and strings in which merges compete."""
    pick = random.Random(2)
    plain = [chr(c) for c in range(0x250)]
    anything = [c for c in map(chr, range(0x11_0000)) if unicodedata.category(c) not in ("Cn", "Cs")]
    alphabets = [plain, anything, list("abAB ' st\n\x85 \x1c "), list("etaoin shrdlu"), ["a", "b"]]
    return ["".join(pick.choices(pick.choice(alphabets), k=pick.randint(0, 80))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_same_ids_as_the_library(name):
    coder = byte_pairs.BytePairs(path(name), max_words=2000)
    encode = library(coder).encode_ordinary
    texts = random_texts(6000)
    for run in (texts[:3000], texts[3000:], texts[:3000]):
        ids, lengths = coder.encode(run)
        for text, own in zip(run, np.split(ids, np.cumsum(lengths)[:-1])):
            assert own.tolist() == encode(text)
            assert coder.decode(own.tolist()) == text.encode()


def test_long_texts_are_cut_at_words():
    text = " ".join(random_texts(3000))
    parts = byte_pairs.cut_at_words(text, 1000)
    assert "".join(parts) == text and len(parts) > 50
    split = byte_pairs.byte_pairs(path()).split
    assert [w for part in parts for w in split(part)] == split(text)


def test_encoded_table(spark):
    rows = with_repeats(documents())
    found = byte_pairs.encode_texts(frame(spark, rows), path(), decode=True)
    found = found.withColumn("back", byte_pairs.decoded_text("ids", path())).collect()
    encode = library(byte_pairs.byte_pairs(path())).encode_ordinary
    assert all(r.back == r.decoded for r in found)
    key = repr
    assert sorted(((r.doc_id, r.ids, bytes(r.back)) for r in found), key=key) == sorted(
        ((r[0], encode(r[1] or ""), (r[1] or "").encode()) for r in rows), key=key)


def test_empty_table(spark):
    assert byte_pairs.encode_texts(frame(spark, []), path()).count() == 0
