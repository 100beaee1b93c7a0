"""Ranked lexical search over compressed posting lists, by Block-Max MaxScore.

An index holds shards of documents.  In a shard each term has a list of the documents
that hold it, in blocks that are compressed by themselves; beside each block stands the
most that one occurrence of the term adds to a score in it.  A search adds up a query's
lists from the one that can add most.  Once the lists that are left can't lift a new
document among the best, only the documents found so far are candidates, and the maxima
of their blocks turn most of them away before any block is decompressed.

All numbers in a score are integers, so it doesn't depend on the order of adding.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The same for the bytes of UTF-8: separators become blanks.
FOLD = bytes([ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)]
             + list(range(128, 256)))
BLOCK = 128  # entries of a posting list that are compressed together
HEAD = np.dtype([("first", "<i4"), ("top", "<i4"), ("at", "<i4"), ("rows", "<i2"), ("width", "<i2")])
INDEX = "shard bigint, term string, docs bigint, heads binary, data binary, ids array<bigint>"


def terms(text: Column | str) -> Column:
    """The terms of a text in order, with repeats."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(TERM), F.lit(0))


def impact(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term's occurrences count in a document, before the term's weight."""
    return 1_000_000_000 * times // (1000 * times + 8 * norm)


def _runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Successive rows with about ``size`` bytes of text."""
    held, total = [], 0
    for batch in batches:
        for at in range(0, len(batch), 64):
            held.append(batch.slice(at, 64))
            total += held[-1].column("text").nbytes
            if total >= size:
                yield pa.Table.from_batches(held)
                held, total = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _folded(docs: pa.Table) -> pa.StringArray:
    """The texts with their terms between blanks."""
    texts = pa.concat_arrays(docs.column("text").chunks).fill_null("")
    _, offsets, data = texts.buffers()
    data = pa.py_buffer((data.to_pybytes() if data else b"").translate(FOLD))
    return pa.StringArray.from_buffers(len(texts), offsets, data, None, 0, texts.offset)


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """How many documents hold a term, and how many terms they hold."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, 4 << 20):
            texts = _folded(run)
            ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
            inside = np.frombuffer(texts.buffers()[2], np.uint8) != 32
            first = inside & ~np.concatenate([[False], inside[:-1]])
            begin = ends[:-1][np.diff(ends) > 0]
            first[begin] = inside[begin]
            begins = np.concatenate([[0], np.cumsum(first, dtype=np.int32)])
            terms = np.diff(begins[ends])
            yield pa.RecordBatch.from_arrays(
                [pa.array([int((terms > 0).sum())]), pa.array([int(terms.sum())])], ["docs", "terms"])

    found = docs.select("text").mapInArrow(counted, "docs bigint, terms bigint")
    return found.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in found.columns)).first()


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Stretches of bytes, one after another, as an Arrow column."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets),
                                                          pa.py_buffer(np.ascontiguousarray(data))])


def _shard(docs: pa.Table, number: int, n_docs: int, n_terms: int) -> pa.RecordBatch:
    """The index rows of some documents: one for each term, and one without a term for
    the documents themselves."""
    texts = _folded(docs)
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    code = coded.indices.to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    blank = pc.index(coded.dictionary, "").as_py()  # stands where a text begins or ends with a separator
    code, doc = code[code != blank], doc[code != blank]
    length = np.bincount(doc, minlength=len(texts))
    norm = 100 - 75 + 75 * length * n_docs // max(n_terms, 1)

    pairs = np.sort(code * len(texts) + doc)
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    times = np.diff(first, append=len(pairs))
    code, doc = np.divmod(pairs[first], len(texts))
    starts = np.flatnonzero(np.diff(code, prepend=-1))
    held = np.diff(starts, append=len(code))
    place = np.arange(len(code)) - np.repeat(starts, held)

    # A block holds the steps from document to document, then the numbers of occurrences.
    block = np.flatnonzero(place % BLOCK == 0)
    rows = np.diff(block, append=len(code))
    step = np.diff(doc, prepend=0)
    step[block] = 0
    heads = np.zeros(len(block), HEAD)
    bytes_end = np.zeros(len(block), np.int64)
    packed = np.zeros(0, np.uint8)
    if len(block):
        most = np.maximum.reduceat(np.maximum(step, times), block)
        width = np.where(most < 1 << 8, 1, np.where(most < 1 << 16, 2, 4))
        bytes_end = np.cumsum(2 * rows * width)
        begin = bytes_end - 2 * rows * width
        packed = np.zeros(bytes_end[-1], np.uint8)
        own = np.repeat(np.arange(len(block)), rows)
        at = begin[own] + (np.arange(len(code)) - block[own]) * width[own]
        for values, shift in ((step, 0), (times, (rows * width)[own])):
            for k in range(4):
                wide = width[own] > k
                packed[(at + shift + k)[wide]] = (values[wide] >> 8 * k) & 255
        heads["first"], heads["rows"], heads["width"] = doc[block], rows, width
        heads["top"] = np.maximum.reduceat(impact(times, norm[doc]), block)
        last = np.searchsorted(block, starts + held)  # after the last block of each term
        list_begin = begin[np.searchsorted(block, starts)]
        heads["at"] = begin - np.repeat(list_begin, np.diff(last, prepend=0))
    last = np.searchsorted(block, starts + held)
    lists = pa.RecordBatch.from_arrays([
        pa.array(np.full(len(starts), number)), coded.dictionary.take(pa.array(code[starts])),
        pa.array(held), _binary(heads.view(np.uint8), last * HEAD.itemsize),
        _binary(packed, bytes_end[last - 1]), pa.nulls(len(starts), pa.list_(pa.int64())),
    ], ["shard", "term", "docs", "heads", "data", "ids"])
    whole = pa.RecordBatch.from_arrays([
        pa.array([number]), pa.array([""]), pa.array([int((length > 0).sum())]),
        pa.array([norm.astype(np.int64).tobytes()], pa.binary()), pa.nulls(1, pa.binary()),
        pa.array([docs.column("doc_id").to_pylist()], pa.list_(pa.int64())),
    ], lists.schema.names)
    return pa.Table.from_batches([whole, lists]).combine_chunks().to_batches()[0]


def build_index(docs: DataFrame, path: str, shard_bytes: int = 16 << 20) -> DataFrame:
    """Write an index of all rows' ``doc_id`` and ``text`` to ``path`` and read it.

    A null text has no terms, like an empty one.  Repeated rows are documents of their own.
    """
    n_docs, n_terms = corpus_size(docs)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, run in enumerate(_runs(batches, shard_bytes)):
            yield _shard(run, first + number, n_docs, n_terms)

    rows = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(indexed, INDEX)
    rows.write.parquet(path)
    return docs.sparkSession.read.schema(INDEX).parquet(path)


class Postings:
    """The list of one term in one shard, and what the term weighs in a query."""

    def __init__(self, heads: bytes, data: bytes, weight: int):
        self.heads, self.data, self.weight = np.frombuffer(heads, HEAD), data, weight
        self.most = weight * int(self.heads["top"].max())

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and how often each holds the term."""
        head = self.heads[number]
        both = np.frombuffer(self.data, f"<u{head['width']}", 2 * head["rows"], head["at"])
        steps, times = both.astype(np.int64).reshape(2, -1)
        return head["first"] + np.cumsum(steps), times

    def add(self, scores: np.ndarray, norm: np.ndarray, blocks: Iterator[int]) -> None:
        for number in blocks:
            docs, times = self.block(number)
            scores[docs] += self.weight * impact(times, norm[docs])

    def bounds(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block where each document would stand, and the most the term can add there."""
        at = np.searchsorted(self.heads["first"], docs, side="right") - 1
        return at, np.where(at < 0, 0, self.weight * self.heads["top"][at].astype(np.int64))


def best(lists: list[Postings], norm: np.ndarray, order: np.ndarray, k: int
         ) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents of a shard with the highest scores above 0, and their scores.
    Equal scores go by ``order``."""
    lists = sorted(lists, key=lambda p: -p.most)
    left = np.cumsum([0, *(p.most for p in reversed(lists))])[::-1]  # what lists from here on can add
    scores = np.zeros(len(norm), np.int64)

    def entry() -> int:
        """The score that the k-th best has for certain."""
        return max(1, int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0)

    essential, needed = 0, 1
    while essential < len(lists) and left[essential] >= needed:
        lists[essential].add(scores, norm, range(len(lists[essential].heads)))
        essential += 1
        needed = entry()
    found = np.flatnonzero(scores)
    rest = [(p, *p.bounds(found)) for p in lists[essential:]]
    may = scores[found] + sum(most for _, _, most in rest)
    for postings, at, most in rest:
        alive = may >= needed
        before = scores[found]
        postings.add(scores, norm, np.unique(at[alive & (at >= 0)]).tolist())
        may += scores[found] - before - most
        needed = entry()
    found = found[may >= needed]
    found = found[np.lexsort((order[found], -scores[found]))[:k]]
    return found, scores[found]


def search(index: DataFrame, queries: DataFrame, k: int = 10, block_queries: int = 1000) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: the ``k`` documents with the
    highest scores above 0 for each row of ``queries``, which has ``item_id`` and ``text``.

    Equal scores go to the smaller ``doc_id``; documents without an id come last.  Queries
    without an id or without terms find nothing, and a repeated id counts once, with its
    smallest text.
    """
    items = (queries.where("item_id is not null").groupBy(F.col("item_id").cast("bigint"))
             .agg(F.min("text").alias("text")))
    n_blocks = max(1, ceil(queries.count() / block_queries))
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).alias("block")
    asked = (items.select("item_id", block, F.explode(terms("text")).alias("term"))
             .groupBy("block", "term", "item_id").agg(F.count(F.lit(1)).alias("times"))
             .groupBy("block", "term").agg(F.collect_list("item_id").alias("items"),
                                           F.collect_list("times").alias("times")))
    n_docs = index.where("term = ''").agg(F.sum("docs")).first()[0] or 0
    odds = (2 * F.lit(n_docs) + 2) / (2 * F.sum("docs") + 1)
    weights = (index.join(asked.select("term").distinct(), "term").groupBy("term")
               .agg(F.floor(1000 * F.log(odds)).alias("weight")))
    nothing = F.array().cast("array<bigint>")
    every_block = asked.select("block").distinct().select(
        "block", F.lit("").alias("term"), nothing.alias("items"), nothing.alias("times"),
        F.lit(0).cast("bigint").alias("weight"))
    wanted = asked.join(weights, "term").select(every_block.columns).unionByName(every_block)

    def search_shard(group: pd.DataFrame) -> pd.DataFrame:
        whole = group["ids"].notna()
        shard = group[whole].iloc[0]
        norm, ids = np.frombuffer(shard["heads"], np.int64), pd.array(shard["ids"], "Int64")
        order = ids.fillna(np.iinfo(np.int64).max).to_numpy(np.int64)
        lists: dict[int, list[Postings]] = {}
        for row in group[~whole].itertuples():
            for item, times in zip(row.items, row.times):
                lists.setdefault(item, []).append(Postings(row.heads, row.data, row.weight * int(times)))
        found = [(item, *best(own, norm, order, k)) for item, own in lists.items()]
        return pd.DataFrame({
            "item_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64),
            "doc_id": ids[np.concatenate([np.zeros(0, int), *(f[1] for f in found)])],
            "score": np.concatenate([np.zeros(0, int), *(f[2] for f in found)])})

    near = (index.join(wanted, "term").groupBy("shard", "block")
            .applyInPandas(search_shard, "item_id bigint, doc_id bigint, score bigint"))
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return (near.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
