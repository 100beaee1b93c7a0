"""Byte-level BPE: texts to token ids and back, by a file of ranked tokens.

The new words of a long run of texts are merged together.  An index leads from each
rank to the places in all words where two neighbouring tokens form the token of that
rank.  Ranks are replayed in ascending order, each over all its places at once; a merge
looks only at the two pairs it touches.  The ids of a word are kept, as most words come
back.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# What the vocabulary's authors split texts by, with white space as Unicode defines it.  Which
# characters are letters and numbers follows the Unicode version of the regex module.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
WORD_END = regex.compile(r"(?<=\P{White_Space}) ")  # no word of WORDS goes on here
RUN_BYTES = 8 << 20
PART_CHARS = 1 << 20


@cache
def byte_pairs(path: str) -> BytePairs:
    """One table of merged words for each Python process."""
    return BytePairs(path)


class MergeReplay:
    """All merges over a list of words, lowest rank first.

    A token is known by the place where it starts.  The arrays end with one more place,
    which belongs to no word and also stands before the first.
    """

    def __init__(self, words: list[bytes], coder: BytePairs):
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        places = np.arange(sizes.sum() + 1, dtype=np.int32)
        self.coder, self.n_words = coder, len(words)
        self.word = np.append(np.repeat(np.arange(len(words), dtype=np.int32), sizes), np.int32(-1))
        self.token = np.append(coder.single[np.frombuffer(b"".join(words), np.uint8)], np.int32(-1))
        self.after, self.before = places + 1, places - 1
        self.pair = np.full(len(places), -1, np.int32)  # rank of a token and the one after it
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        self._enter(places[:-1], places[1:])

    def _enter(self, left: np.ndarray, right: np.ndarray) -> None:
        """Put pairs of neighbours into the index."""
        rank = self.coder.pair_ranks(self.token[left], self.token[right])
        rank[self.word[left] != self.word[right]] = -1
        self.pair[left] = rank
        known = np.flatnonzero(rank >= 0)
        order = known[np.argsort(rank[known], kind="stable")]
        rank, left = rank[order], left[order]
        first = np.flatnonzero(np.diff(rank, prepend=-1)).tolist()
        for a, b in zip(first, [*first[1:], len(rank)]):
            self._due(int(rank[a]), left[a:b])

    def _due(self, rank: int, places: np.ndarray) -> None:
        if rank in self.index:
            self.index[rank].append(places)
        else:
            self.index[rank] = [places]
            heapq.heappush(self.due, rank)

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and the number of ids of each word."""
        while self.due:
            rank = heapq.heappop(self.due)
            places = np.sort(np.concatenate(self.index.pop(rank)))
            places = places[self.pair[places] == rank]  # the others were merged otherwise
            # A word takes one merge at a time, as that may form a pair of lower rank.
            first = np.diff(self.word[places], prepend=-1) != 0
            if not first.all():
                self._due(rank, places[~first])
            left = places[first]
            right = self.after[left]
            stop, before = self.after[right], self.before[left]
            self.token[left], self.token[right], self.pair[right] = rank, -1, -1
            self.after[left], self.before[stop] = stop, left
            self._enter(np.concatenate([before, left]), np.concatenate([left, stop]))
        kept = self.token >= 0
        return self.token[kept], np.bincount(self.word[kept], minlength=self.n_words)


class BytePairs:
    """The tokens of a rank file: one base64 token and its rank on each line.

    ``max_words`` bounds the memory of the table of merged words: a full one starts anew
    with the next run of texts.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        with open(path, "rb") as file:
            pairs = [line.split() for line in file if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.base = max(self.tokens) + 1
        halves = np.array(sorted(
            (self.ranks[t[:i]] * self.base + self.ranks[t[i:]], rank)
            for t, rank in self.ranks.items() for i in range(1, len(t))
            if t[:i] in self.ranks and t[i:] in self.ranks))
        self.halves, self.wholes = halves[:, 0].copy(), halves[:, 1].astype(np.int32)
        self.split = regex.compile(WORDS).findall
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that two tokens form; -1: none."""
        pairs = left.astype(np.int64) * self.base + right
        at = np.minimum(np.searchsorted(self.halves, pairs), len(self.halves) - 1)
        return np.where(self.halves[at] == pairs, self.wholes[at], np.int32(-1))

    def _learn(self) -> None:
        """Find the ids of the words that have none yet.  A word that is a token stays whole."""
        words = [w.encode("utf-8", "replace") for w in islice(self.number, len(self.sizes), None)]
        if words:
            whole = np.array([self.ranks.get(w, -1) for w in words])
            ids, sizes = MergeReplay([b"" if r >= 0 else w for w, r in zip(words, whole)], self).run()
            ends = np.cumsum(sizes)
            ids = np.insert(ids, ends[whole >= 0], whole[whole >= 0])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.sizes = np.concatenate([self.sizes, np.where(whole >= 0, 1, sizes).astype(np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids of each text."""
        if len(self.number) > self.max_words:
            self._forget()
        number = self.number.__getitem__
        words = [np.concatenate([np.fromiter(map(number, self.split(part)), np.int32)
                                 for part in cut_at_words(text)]) for text in texts]
        self._learn()
        first = np.cumsum(self.sizes) - self.sizes
        ids, lengths = [], np.zeros(len(texts), np.int64)
        for i, own in enumerate(words):
            sizes = self.sizes[own]
            ends = np.cumsum(sizes)
            lengths[i] = ends[-1] if len(own) else 0
            take = np.repeat(first[own] - ends + sizes, sizes) + np.arange(lengths[i])
            ids.append(self.ids[take])
        return np.concatenate([np.zeros(0, np.int32), *ids]), lengths

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def cut_at_words(text: str, size: int = PART_CHARS) -> list[str]:
    """The text in parts of about ``size`` characters, cut where a word ends."""
    parts, at = [], 0
    while len(text) - at > size and (found := WORD_END.search(text, at + size)):
        parts.append(text[at:found.start()])
        at = found.start()
    return [*parts, text[at:]]


def encode_texts(docs: DataFrame, path: str, decode: bool = False) -> DataFrame:
    """``doc_id`` and the token ``ids`` (array<int>) of each row's ``text``.

    ``path`` names the rank file.  A null or empty text has no ids.  Repeated rows stay.
    Special tokens are ordinary text.  With ``decode`` there is also ``decoded``, the bytes
    that the ids stand for.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(path)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            run = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // RUN_BYTES
            for rows in np.split(np.arange(len(run)), np.flatnonzero(np.diff(run)) + 1):
                if not len(rows):
                    continue
                ids, lengths = coder.encode(texts.slice(rows[0], len(rows)).to_pylist())
                ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                columns = {"doc_id": batch.column("doc_id").slice(rows[0], len(rows)),
                           "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))}
                if decode:
                    columns["decoded"] = pa.array(
                        [coder.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, ids array<int>" + ", decoded binary" * decode
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encoded, schema)


def decoded_text(ids: Column | str, path: str) -> Column:
    """The bytes that token ids stand for; null for null."""
    @pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = byte_pairs(path)
        for rows in batches:
            yield rows.map(lambda row: None if row is None else coder.decode(row.tolist()))

    return decode(ids)
