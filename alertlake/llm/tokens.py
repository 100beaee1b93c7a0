"""Token ids for batches of texts, encoding every distinct word once."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MARKS = ("", ".", ",")
PROBES = ("the", "Anthology", "word.", "LETTERS,", "a", "I.", "Été.", "the  Word.\nnext, again")


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python process, so that tasks share its word table."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes Arrow string arrays with a ``tokenizers`` file.

    A tokenizer that never joins text across white space, nor letters with a full
    stop or comma after them, and ignores case gives the same ids for a text as
    for these pieces one after another.  Pieces repeat, so each is encoded once
    and looked up from then on.  ``PROBES`` show whether the file behaves that
    way; if not, whole texts are encoded.  Some letters become a letter and an accent
    of its own, which does join the mark, so each last letter is tried with each mark.

    ``max_pieces`` bounds the memory of the table: a full one starts anew.
    """

    def __init__(self, path: str, max_pieces: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.max_pieces = max_pieces
        self.pieces: dict[str, bytes] = {}
        self.apart: dict[str, bool] = {}
        self.by_piece = self._library(PROBES) == [
            self._by_piece(pa.array([p]))[0].tobytes() for p in PROBES]

    def _library(self, texts: list[str] | tuple[str, ...]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _stands_apart(self, end: str) -> bool:
        """Whether the tokenizer always parts this letter from the mark after it."""
        if end not in self.apart:
            normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
            text = normal.normalize_str(end) if normal else end
            pieces = split.pre_tokenize_str(text) if split else []
            self.apart[end] = len(pieces) > 1 and pieces[-1][0] == end[-1]
        return self.apart[end]

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        known = self.pieces
        new = [p for p in pieces if p not in known]
        if len(known) + len(new) > self.max_pieces:
            known.clear()
            new = pieces
        # Lower-case ASCII letters pass all steps before the model unchanged.
        plain = [p for p in new if p.isascii() and p.isalpha() and p.islower()]
        tokenize = self.tokenizer.model.tokenize
        known.update((p, array("I", [t.id for t in tokenize(p)]).tobytes()) for p in plain)
        other = [p for p in new if p not in known]
        known.update(zip(other, self._library(other)))
        return [known[p] for p in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the number of ids of each text.  A null is empty."""
        texts = texts.fill_null("")
        return self._by_piece(texts) if self.by_piece else _joined(self._library(texts.to_pylist()))

    def _by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        stems, marks = words, np.zeros(len(words), np.int32)
        for number, mark in enumerate(MARKS[1:], 1):
            stem = pc.utf8_slice_codeunits(words, 0, -1)
            marked = pc.and_(pc.ends_with(words, mark), pc.utf8_is_alpha(stem))
            ends = pc.utf8_slice_codeunits(words, -2, None).dictionary_encode()
            seen = set(pc.unique(ends.indices.filter(marked)).to_pylist())
            apart = [i in seen and self._stands_apart(e) for i, e in enumerate(ends.dictionary.to_pylist())]
            marked = pc.and_(marked, pa.array(apart, pa.bool_()).take(ends.indices))
            stems = pc.if_else(marked, stem, stems)
            marks[marked.to_numpy(zero_copy_only=False)] = number
        stems = pc.if_else(pc.utf8_is_alpha(stems), pc.ascii_lower(stems), stems).dictionary_encode()
        ids, sizes = _joined(self._look_up([*stems.dictionary.to_pylist(), *MARKS]))
        # Two pieces for each word: its stem, and its mark or nothing.
        both = np.column_stack([stems.indices.to_numpy(), marks + len(stems.dictionary)])
        pieces = both.astype(np.int32)[coded.indices.to_numpy()].ravel()
        first = np.cumsum(sizes, dtype=np.int32) - sizes
        lengths = sizes[pieces]
        ends = np.zeros(len(pieces) + 1, np.int32)
        np.cumsum(lengths, out=ends[1:])
        take = np.repeat(first[pieces] - ends[:-1], lengths)
        take += np.arange(ends[-1], dtype=np.int32)
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        return ids[take], np.diff(ends[2 * bounds]).astype(np.int64)


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, parts), np.int32, len(parts)) // 4
    return np.frombuffer(b"".join(parts), np.uint32), sizes


def encoded_parts(batches: Iterator[pa.RecordBatch], path: str, end_id: int, part_bytes: int
                  ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The ``doc_id`` column, the ids and the start of each text followed by the total, for
    runs of rows with about ``part_bytes`` of ``text``.  ``end_id`` follows each text."""
    encoder = word_encoder(path)
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy()
        part = np.cumsum(sizes, dtype=np.int64) // part_bytes
        for rows in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
            if len(rows):
                own = batch.slice(rows[0], len(rows))
                ids, lengths = encoder.encode(own.column("text"))
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                yield own.column("doc_id"), ids, np.concatenate([[0], np.cumsum(lengths + 1)])
