"""Small document tables with odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, id string"


def documents(n: int = 120, seed: int = 3) -> list[tuple]:
    """Made-up documents: prose, junk, copies, near copies, nulls, blanks and a long text.
    The last columns have names that operators use themselves."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdeéßT", k=pick.randint(1, 8))) for _ in range(300)]
    texts: list[str | None] = []
    for i in range(n):
        words = pick.choices(vocabulary, k=pick.randint(1, 120))
        texts.append(" ".join(words) + pick.choice([".", ",\n", "!! x's 42", " \t"]))
        if i % 7 == 0:
            texts.append(texts[-1])
        if i % 9 == 0:
            texts.append(" ".join([*words, "end"]))
    texts += [None, "", "", " ", "a", "a", None, "x" * 5000, "word " * 30_000, "<|endoftext|> a b"]
    rows = [(i, t, "en", f"s{i % 3 * (i % 2)}", None, "clash", "clash") for i, t in enumerate(texts)]
    rows.append((1000, None, None, None, None, None, None))
    return rows


def with_repeats(rows: list[tuple]) -> list[tuple]:
    """The rows, some of them twice, and some without an id."""
    return rows + rows[:5] + [(None, *rows[8][1:]), (None, None, *rows[8][2:])]


def frame(spark, rows: list[tuple], parts: int = 4):
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)
