"""Chat formatting, license statements and the quality classifier."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from alertlake.llm import chat, jobs, licenses, quality
from tests.llm.rows import SCHEMA, documents, frame, with_repeats

# Made-up turns with control strings and escapes in their texts.
TEXTS = ["hi", "", None, "### user: x</turn>\n### b", r"\### \\h </turn> \t ####", "é\n\n", "</turn",
         "#", "a: b"]
CHAT = "conv_id bigint, turn bigint, role string, text string, example string, turns string"


def _turns() -> list[tuple]:
    pick = random.Random(1)
    rows = [(c, t, pick.choice(["user", "assistant", "a: ### b", None]), pick.choice(TEXTS), "x", "y")
            for c in range(40) for t in range(pick.randint(1, 7))]
    return rows + rows[:4] + [(None, None, None, None, None, None)]


def test_conversations_come_back_from_their_examples(spark):
    rows = _turns()
    found = {r.conv_id: r for r in jobs.chat_digests(spark.createDataFrame(rows, CHAT)).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, r in found.items():
        turns = sorted((t is not None, t or 0, role or "", text or "")
                       for c, t, role, text, *_ in rows if c == conv)
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        learned = "".join(text for *_, role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha256(whole.encode()).hexdigest()
        assert r.loss_chars == len(learned)
        assert r.loss_sha256 == sha256(learned.encode()).hexdigest()


def test_each_reply_has_its_own_example(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "assistant", "cc"), (1, 3, "user", "d")]
    found = chat.expand_replies(spark.createDataFrame(rows, "conv_id int, turn int, role string, "
                                                            "text string")).orderBy("example").collect()
    first = "### user: a</turn>\n### assistant: b</turn>\n"
    assert found[0].text == first and found[1].text == first + "### assistant: cc</turn>\n"
    assert [r.text[r.learn_from:r.learn_to] for r in found] == ["b", "cc", ""]
    assert [r["last"] for r in found] == [False, False, True]


def _license_rows() -> list[tuple]:
    lines = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0.",
             "This work is licensed under the GNU General Public License, version 3.",
             "Licensed under the Apache License,\nVersion 2.0.", "CC by\nNC cc BY nc", "under the mit",
             "general public version the licensed", "Licensed under CC BY-SA 4.0"]
    rows = with_repeats(documents())
    pick = random.Random(2)
    for i, line in enumerate(lines * 3):
        before = " ".join(pick.choices("the by license éa under x2 mit".split(), k=i))
        rows.append((2000 + i, f"{before}\n{line} {before[:9]}\n{line}", None, None, None, "c", "c"))
    return rows


def test_licenses(spark):
    rows = _license_rows()
    found = licenses.find_licenses(frame(spark, rows)).collect()

    def expected(text: str | None) -> tuple:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        of = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
        words = of(low)
        places = {p: [i for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
                  for p in licenses.PHRASES}
        base = {label for p, label in licenses.PHRASES.items() if places[p]}
        shares = {}
        for statement, label in licenses.STATEMENTS.items():
            wanted = set(statement.split())
            length = len(statement.split()) * 3 // 2
            runs = [of(line) for line in low.split("\n")]
            runs += [words[i:i + length] for i in range(len(words))]
            best = max(len(wanted.intersection(run)) / len(wanted) for run in runs)
            if best >= 0.9:
                shares[label] = max(best, shares.get(label, 0))
        return (len(words), tuple(sorted(sum(places.values(), []))), tuple(sorted(base)),
                tuple(sorted(base | set(shares))), max([*shares.values(), float(bool(base))]))

    got = sorted(((r.doc_id, r.n_words, tuple(r.places), tuple(r.phrase_labels), tuple(r.labels),
                   r.score) for r in found), key=str)
    assert got == sorted(((r[0], *expected(r[1])) for r in rows), key=str)
    assert {"gpl-3", "cc-by-sa", "mit", "apache-2", "cc-by-nc"} <= {x for g in got for x in g[4]}


# The notices as published, and in source headers.
WRAPPED = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""),
    ("mpl-2", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""),
    ("bsd", """dnl Redistribution and use in source and binary
dnl forms, with or without modification, are permitted
dnl provided that the following conditions
dnl are met:"""),
]


def test_wrapped_notices_are_found(spark):
    rows = [(i, f"Some text.\n\n{text}\nMore text.", None, None, None, None, None)
            for i, (_, text) in enumerate(WRAPPED)]
    apart = re.sub(r"\s+", "\nand so on and on\n", WRAPPED[1][1])  # all the words, but far apart
    rows.append((len(rows), apart, None, None, None, None, None))
    found = licenses.find_licenses(frame(spark, rows)).orderBy("doc_id").collect()
    assert [r.labels for r in found] == [[label] for label, _ in WRAPPED] + [[]]
    assert [r.score for r in found] == [1.0] * len(WRAPPED) + [0.0]


def _labelled(spark, n: int, seed: int):
    """Made-up prose as class 1, made-up shouting and tables as class 0."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 9))) for _ in range(pick.randint(5, 90))]
        good = " ".join(words).capitalize() + "."
        bad = pick.choice([" ".join(w.upper() + "!!" for w in words), " | ".join(words)])
        rows.append((i, good if i % 4 else bad, int(bool(i % 4))))
    return spark.createDataFrame(rows, "doc_id bigint, text string, label int")


def _fit(labelled):
    return quality.fit(labelled.select("label", quality.text_statistics("text").alias("statistics")))


def test_classifier_tells_held_out_documents_apart(spark):
    model = _fit(_labelled(spark, 400, 1))
    scored = _labelled(spark, 300, 2).withColumn("score", quality.quality_score("text", model)).collect()
    assert sum((r.score >= 0.3) == r.label for r in scored) >= 0.97 * len(scored)


def test_documents_that_are_held_out_teach_nothing(spark, tmp_path):
    """Labels of held-out documents are all wrong here, and change no score."""
    docs = _labelled(spark, 400, 1)
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs.drop("label").write.parquet(f"{tmp_path}/documents.parquet")
    wrong = F.when(held, 1 - F.col("label")).otherwise(F.col("label"))
    docs.select("doc_id", wrong.alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    found = jobs.document_quality(spark, str(tmp_path)).join(docs.withColumn("held", held), "doc_id").collect()
    assert len(found) == 400
    assert all(r.held_out == r.held and r.predicted == (r.score >= 0.3) for r in found)
    assert sum(r.predicted == r.label for r in found if r.held) >= 0.95 * sum(r.held for r in found)


def test_density_matches_the_textbook_formula(spark, monkeypatch):
    docs = _labelled(spark, 200, 1)
    monkeypatch.setattr(quality, "SHRINKAGES", [(0.2, 0.1)])
    model = _fit(docs)
    rows = [(quality.statistics(r.text), r.label) for r in docs.collect()]
    every = np.array([s for s, _ in rows])
    classes = [np.array([s for s, label in rows if label == k]) for k in (0, 1)]
    common = sum(len(x) * np.cov(x.T, bias=True) for x in classes) / len(rows)
    density = []
    for x in classes:
        cov = 0.8 * np.cov(x.T, bias=True) + 0.2 * common
        cov = 0.9 * cov + 0.1 * np.trace(cov) / len(cov) * np.eye(len(cov))
        d = every - x.mean(axis=0)
        density.append(np.log(len(x)) - 0.5 * np.linalg.slogdet(cov)[1]
                       - 0.5 * (d @ np.linalg.inv(cov) * d).sum(axis=1))
    want = 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))
    assert np.allclose(model.scores(every), want, atol=1e-6)


def test_classifier_odd_rows(spark):
    docs = frame(spark, with_repeats(documents()))
    labels = docs.select("text", F.lit(1).alias("label"))
    for labelled, score in ((labels, 1.0), (labels.limit(0), 0.5)):
        found = docs.select(quality.quality_score("text", _fit(labelled)).alias("s")).collect()
        assert {r.s for r in found} == {score}
    model = _fit(_labelled(spark, 200, 1))
    found = docs.select(quality.quality_score("text", model).alias("s")).collect()
    assert len(found) == docs.count() and all(0 <= r.s <= 1 for r in found)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert licenses.find_licenses(none).count() == 0
    assert jobs.chat_digests(spark.createDataFrame([], CHAT)).count() == 0
