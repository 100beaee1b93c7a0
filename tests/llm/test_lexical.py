"""Block-Max MaxScore against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from alertlake.llm import lexical
from alertlake.session import fresh_path
from tests.llm.rows import documents, frame, with_repeats

FOLD = str.maketrans(lexical.UPPER, lexical.LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(lexical.TERM, (text or "").translate(FOLD))


def brute_force(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counted = [(d[0], Counter(words(d[1]))) for d in docs]
    n_docs = sum(1 for _, c in counted if c)
    n_terms = sum(sum(c.values()) for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    out = []
    for item, text in queries:
        scores = []
        for doc, count in counted:
            norm = 25 + 75 * sum(count.values()) * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                * (10**9 * count[w] // (1000 * count[w] + 8 * norm)) for w in words(text) if w in count)
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if lost else doc, -score)
                for rank, (score, lost, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("shard_bytes, k", [(1 << 24, 10), (20_000, 10), (1, 3)])
def test_same_ranking_as_brute_force(spark, shard_bytes, k):
    rows = with_repeats(documents(600))
    picked = [r[1] for r in rows[3:300:12]]
    queries = [(i, t) for i, t in enumerate([*picked, None, "", "zzz", "a a a b", "É é Ab-aB", "word"])]
    index = lexical.build_index(frame(spark, rows), fresh_path(spark, "index"), shard_bytes)
    asked = spark.createDataFrame([(i, t, "x") for i, t in queries] + [(None, "a", "x"), (*queries[0], "x")],
                                  "item_id bigint, text string, score string")
    found = lexical.search(index, asked, k, block_queries=10)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, queries, k))


def test_block_maxima_spare_blocks(monkeypatch):
    """A frequent term's blocks are only read where a document of the rare term may stand."""
    n = 40 * lexical.BLOCK
    norm = np.full(n, 100)

    def postings(docs: np.ndarray, weight: int) -> lexical.Postings:
        heads = np.zeros(-(-len(docs) // lexical.BLOCK), lexical.HEAD)
        data = b""
        for i, head in enumerate(heads):
            own = docs[i * lexical.BLOCK:(i + 1) * lexical.BLOCK]
            steps = np.diff(own, prepend=own[0])
            head["first"], head["at"], head["rows"], head["width"] = own[0], len(data), len(own), 4
            head["top"] = lexical.impact(np.array([1]), norm[:1])[0]
            data += np.concatenate([steps, np.ones(len(own))]).astype("<u4").tobytes()
        return lexical.Postings(heads.tobytes(), data, weight)

    rare, frequent = postings(np.arange(100, 112), 9000), postings(np.arange(n), 5)
    read = []
    block = lexical.Postings.block
    monkeypatch.setattr(lexical.Postings, "block", lambda self, i: read.append((self.weight, i)) or block(self, i))
    found, scores = lexical.best([frequent, rare], norm, np.arange(n), 10)
    assert found.tolist() == list(range(100, 110)) and len(set(scores)) == 1
    assert read == [(9000, 0), (5, 0)]


def test_empty_tables(spark):
    index = lexical.build_index(frame(spark, []), fresh_path(spark, "index"))
    queries = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert lexical.search(index, queries).count() == 0
    index = lexical.build_index(frame(spark, documents(5)), fresh_path(spark, "index"))
    assert lexical.search(index, queries.limit(0)).count() == 0
