"""Packing tokenized documents into training sequences of several lengths.

A document is routed to the shortest context tier that holds it; what exceeds
the longest tier is first cut into full windows.  Each tier packs its own
windows, from the longest tier down.  A gap beside a document is filled with
the largest pieces that fit from the same and shorter tiers, and the last bit
by cutting a piece, so every window is full.  The sequences are then dealt to
step groups of nearly equal token counts and attention cost.

Packing works on a few megabytes of text at a time: memory is bounded, nothing is
shuffled, and a lost task is simply run again.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from alertlake.llm.tokens import encoded_parts
from alertlake.llm.workers import tidy

PART_BYTES = 2 << 20  # of text that is packed together
TIERS = (256, 512, 1024, 2048)
SCHEMA = ("doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, tier int, step_group bigint")

Piece = tuple[int, int, int]  # length, document, start within the document


def _tier(length: int, tiers: tuple[int, ...]) -> int:
    return next(i for i, size in enumerate(tiers) if length <= size)


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Sequences of pieces that cover documents of the given lengths exactly once.

    Every sequence is as long as a tier, except the few that hold the rest of
    the last window: they are cut at powers of two, so they need no padding.
    """
    longest = tiers[-1]
    full: list[list[Piece]] = []
    waiting: list[list[Piece]] = [[] for _ in tiers]
    for doc, length in enumerate(lengths):
        whole = length - length % longest
        full += [[(longest, doc, at)] for at in range(0, whole, longest)]
        if length > whole:
            waiting[_tier(length - whole, tiers)].append((length - whole, doc, whole))
    for pieces in waiting:
        pieces.sort()
    for level in reversed(range(len(tiers))):
        while waiting[level]:
            window, gap = [waiting[level].pop()], tiers[level]
            gap -= window[0][0]
            while gap and (piece := _fill(waiting, level, gap, tiers)):
                window.append(piece)
                gap -= piece[0]
            full += [window] if not gap else _powers_of_two(window)
    return full


def _fill(waiting: list[list[Piece]], level: int, gap: int,
          tiers: tuple[int, ...]) -> Piece | None:
    """The largest waiting piece that fits the gap, or else the head of a longer one."""
    for pieces in reversed(waiting[: level + 1]):
        if at := bisect_right(pieces, (gap, float("inf"), 0)):
            return pieces.pop(at - 1)
    for pieces in waiting[: level + 1]:
        if pieces:
            length, doc, start = pieces.pop(0)
            rest = (length - gap, doc, start + gap)
            insort(waiting[_tier(rest[0], tiers)], rest)
            return gap, doc, start
    return None


def _powers_of_two(window: list[Piece]) -> list[list[Piece]]:
    """The window cut at the binary digits of its length."""
    out: list[list[Piece]] = []
    left = sum(p[0] for p in window)
    room = 0
    for length, doc, start in window:
        while length:
            if not room:
                room = 1 << (left.bit_length() - 1)
                out.append([])
            take = min(length, room)
            out[-1].append((take, doc, start))
            length, start, room, left = length - take, start + take, room - take, left - take
    return out


def step_groups(sequences: list[list[Piece]], step_tokens: int) -> list[int]:
    """A group for each sequence.  The costliest go first, each to the group with
    the fewest tokens so far, so groups match in tokens and in long documents."""
    sizes = [sum(p[0] for p in s) for s in sequences]
    costs = [sum(p[0] ** 2 for p in s) for s in sequences]
    heap = [(0, 0, g) for g in range(max(1, round(sum(sizes) / step_tokens)))]
    groups = [0] * len(sequences)
    for i in sorted(range(len(sequences)), key=lambda i: (-sizes[i], -costs[i], i)):
        tokens, cost, group = heap[0]
        groups[i] = group
        heapq.heapreplace(heap, (tokens + sizes[i], cost + costs[i], group))
    return groups


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int,
                   tiers: tuple[int, ...] = TIERS, step_tokens: int = 65_536) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its
    sequence, and its ids (little-endian unsigned 32-bit).

    Reads ``doc_id`` and ``text``.  A null or empty text is the end id alone.
    Repeated rows are documents of their own.  No rows give no sequences.
    ``tiers`` are ascending powers of two.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = group = TaskContext.get().partitionId() << 36
        for doc_ids, ids, starts in encoded_parts(batches, tokenizer_path, end_id, PART_BYTES):
            lengths = np.diff(starts).tolist()
            sequences = pack(lengths, tiers)
            groups = step_groups(sequences, step_tokens)
            rows = []
            for i in sorted(range(len(sequences)), key=groups.__getitem__):
                offset, size = 0, sum(p[0] for p in sequences[i])
                for length, doc, start in sequences[i]:
                    rows.append((doc, start, length, sequence, offset, size, group + groups[i]))
                    offset += length
                sequence += 1
            group += max(groups, default=-1) + 1
            doc, start, length, number, offset, size, step = np.array(rows, dtype=np.int64).T
            at = starts[doc] + start
            yield pa.RecordBatch.from_arrays([
                doc_ids.take(pa.array(doc)), pa.array(start),
                pa.array([ids[a:b].tobytes() for a, b in zip(at, at + length)], pa.binary()),
                pa.array(np.diff(starts)[doc]), pa.array(number), pa.array(offset),
                pa.array(size.astype(np.int32)), pa.array(step),
            ], ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "tier",
                "step_group"])

    return docs.select("doc_id", "text").mapInArrow(tidy(packed), SCHEMA)
