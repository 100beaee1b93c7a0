"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most d bits share at least 8 - d of
their 8 bytes, position by position.  An inverted index on byte positions
finds them: every fingerprint is listed under sets of ``KEY_BYTES`` of its
bytes, chosen so that any two fingerprints with the guaranteed number of
shared bytes meet under one set at least.  Single bytes as keys would make
lists of 1/256 of the corpus; sets of four make lists of a few rows.

Where two fingerprints meet, their shared bytes are counted, pairs below the
guaranteed number are dropped, and the rest is verified bit by bit.  Equal
fingerprints are one entry from the start.  A long list yields a star of links
for each of its connected groups instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from alertlake.llm.workers import tidy
from alertlake.operators.graph import component_labels
from alertlake.session import cut_lineage

KEY_BYTES = 4
LONG_LIST = 64
SHINGLE_BLOCK = 65_536
hash_shingle = partial(xxh64_intdigest, seed=42)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of all word shingles, repeats included, with A-Z lower-cased.

    A bit is set if more than half the shingle hashes have it.  A text with
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) >= shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    elif words:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        return 0
    hashes = np.fromiter(map(hash_shingle, shingles), np.dtype("<u8"), n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLE_BLOCK):
        block = hashes[at: at + SHINGLE_BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a bigint with the 64 bits) of whole texts."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")],
                             np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(tidy(hashed), "doc_id bigint, fingerprint bigint")


def key_sets(shared: int, size: int = KEY_BYTES) -> list[tuple[int, ...]]:
    """Sets of ``size`` byte positions such that any ``shared`` positions contain one,
    picked greedily by how many position sets they still add."""
    size = min(size, shared)
    missing = {frozenset(c) for c in combinations(range(8), shared)}
    chosen = []
    while missing:
        best = max(combinations(range(8), size), key=lambda c: sum(m.issuperset(c) for m in missing))
        chosen.append(best)
        missing = {m for m in missing if not m.issuperset(best)}
    return chosen


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs share the guaranteed number of bytes and then differ in few bits."""
    differ = a ^ b
    counted = np.flatnonzero(
        (differ[..., None].view(np.uint8) == 0).sum(axis=-1, dtype=np.uint8) >= 8 - max_bits)
    return counted[np.bitwise_count(differ.ravel()[counted]) <= max_bits]


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Arrays of linked fingerprints (n, 2) that connect what is near under equal keys.
    ``keys`` is sorted."""
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    sizes = np.diff(starts, append=len(keys))
    at = np.flatnonzero(np.repeat(sizes <= LONG_LIST, sizes))
    for step in range(1, LONG_LIST):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        near = at[_near(prints[at], prints[at + step], max_bits)]
        yield np.stack([prints[near], prints[near + step]], axis=1)
    for i in np.flatnonzero(sizes > LONG_LIST):
        yield from _stars(prints[starts[i]: starts[i] + sizes[i]], max_bits)


def _stars(prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links from one member of each connected group to its others: the group grows
    from it, and each fingerprint that joins leaves the rest to be compared."""
    rest = prints
    while len(rest) > 1:
        centre, rest = rest[0], rest[1:]
        front = [centre]
        while front and len(rest):
            near = _near(rest, np.full_like(rest, front.pop()), max_bits)
            if len(near):
                joined = rest[near]
                yield np.stack([np.full_like(joined, centre), joined], axis=1)
                front.extend(joined)
                rest = np.delete(rest, near)


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``src`` and ``dst``: links that connect all distinct fingerprints which differ in
    at most ``max_bits`` (0 to 7) bits, directly or over others."""
    value = F.col("fingerprint")
    byte = [F.shiftrightunsigned(value, 8 * i).bitwiseAND(F.lit(255)) for i in range(8)]

    def key(number: int, positions: tuple[int, ...]):
        packed = F.lit(number).cast("bigint")
        for p in positions:
            packed = packed * 256 + byte[p]
        return packed

    keys = F.array(*[key(i, s) for i, s in enumerate(key_sets(8 - max_bits))])
    listed = (prints.select("fingerprint", F.explode(keys).alias("key"))
              .repartition("key").sortWithinPartitions("key"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            k = np.concatenate([held_keys, batch.column("key").to_numpy()])
            p = np.concatenate([held, batch.column("fingerprint").to_numpy().view(np.uint64)])
            whole = np.searchsorted(k, k[-1]) if len(k) else 0  # the last list may go on
            yield from _edges(k[:whole], p[:whole])
            held_keys, held = k[whole:], p[whole:]
        yield from _edges(held_keys, held)

    def _edges(k: np.ndarray, p: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(k):
            for pairs in _links(k, p, max_bits):
                if len(pairs):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(pairs[:, i].copy().view(np.int64)) for i in (0, 1)],
                        ["src", "dst"])

    return listed.mapInArrow(tidy(linked), "src bigint, dst bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that can be
    reached over links of at most ``max_bits`` differing bits.

    Reads ``doc_id`` and ``text``; one row comes back for each row read.  Null and
    empty texts have fingerprint 0 and link like any other.  A row without
    ``doc_id`` belongs to a component but never names it.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    nodes = first.select(F.col("fingerprint").alias("id"))
    labels = component_labels(nodes, fingerprint_links(first, max_bits))
    labelled = first.join(labels, F.col("fingerprint") == F.col("id"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    components = labelled.join(smallest, "label").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
