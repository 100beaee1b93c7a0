"""License statements in documents, by an exact set-similarity join with templates.

A line of text matches a template when it contains at least ``threshold`` of
the template's distinct words.  So do words in a row, whatever lines they are on,
if they are at most half as many again as the template has: notices are wrapped, and
comment signs such as "dnl" may stand between their lines.

All words of the templates are ordered by how many documents have them, rarest
first.  Then three filters drop nearly every line before words are compared:

* prefix: a match shares one of the template's rarest words, because leaving
  all of them out would leave too few others;
* length: a line with fewer known words than the match needs is out;
* position: the words after the first shared one must still be enough.

Words in a row are only compared in documents that have enough of the template's
words at all, and only from one of these words on.

The templates travel inside the query plan, so documents are read twice (for
the frequencies and for the matches) and never shuffled.
"""

from __future__ import annotations

import string
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters between words: all of ASCII but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license wherever their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Statements that authors put into their works, and the license they declare.
STATEMENTS = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
}


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SEPARATORS), lambda w: w != "")


def _strings(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")


def by_frequency(lines: DataFrame, vocabulary: list[str]) -> list[str]:
    """The vocabulary, words of the fewest documents first; ties in alphabetical order."""
    known = F.array_intersect(F.flatten("lines"), _strings(vocabulary))
    counts = dict(lines.select(F.explode(known).alias("word")).groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _best_line(template: list[str], threshold: float) -> Column:
    """The largest share of the template's words in one of the ``lines``."""
    return F.array_max(F.transform("lines", lambda line: _containment(line, template, threshold)))


def _containment(known: Column, template: list[str], threshold: float) -> Column:
    """The share of the template's words in a line, or 0 if below the threshold.  Both
    word lists are in the order of frequency."""
    needed = ceil(threshold * len(template))
    words, size = _strings(template), F.size(known)
    prefix = _strings(template[: len(template) - needed + 1])
    shared = F.get(F.array_intersect(F.slice(known, 1, size - needed + 1), prefix), F.lit(0))
    left = F.least(size - F.array_position(known, shared),
                   F.lit(len(template)) - F.array_position(words, shared)) + 1
    overlap = F.size(F.array_intersect(known, words))
    return (F.when(size < needed, 0.0).when(F.coalesce(left, F.lit(0)) < needed, 0.0)
            .when(overlap < needed, 0.0).otherwise(overlap / len(template)))


def _best_run(template: list[str], length: int, threshold: float) -> Column:
    """The largest share of the template's words among ``length`` of the ``words`` in a
    row, or 0 if below the threshold."""
    needed, wanted = ceil(threshold * len(template)), _strings(template)

    def overlap(word: Column, i: Column) -> Column:
        run = F.slice("words", i + 1, F.lit(length))
        return F.when(F.array_contains(wanted, word), F.size(F.array_intersect(run, wanted))).otherwise(0)

    enough = F.size(F.array_intersect("stated", wanted)) >= needed
    best = F.when(enough, F.array_max(F.transform("words", overlap)))
    return F.when(best >= needed, best / len(template)).otherwise(0.0)


def _places(words: Column, phrase: list[str], known: Column) -> Column:
    """Where the phrase starts, if the document has all its words."""
    def here(i: Column) -> Column:
        same = [F.get(words, i + k) == w for k, w in enumerate(phrase)]
        return F.forall(F.array(*same), lambda s: s)

    last = F.size(words) - len(phrase)
    complete = F.size(F.array_intersect(known, _strings(phrase))) == len(set(phrase))
    return F.when(complete & (last >= 0), F.filter(F.sequence(F.lit(0), last), here)).otherwise(
        F.array().cast("array<int>"))


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  statements: dict[str, str] = STATEMENTS, threshold: float = 0.9) -> DataFrame:
    """``doc_id``, ``n_words``, ``places`` (the sorted word numbers at which a phrase starts),
    ``phrase_labels``, ``labels`` (of phrases and statements) and ``score``, the best
    containment.

    Reads ``doc_id`` and ``text``, with A-Z as a-z.  One row comes back for each row
    read.  Null and empty texts have no words, no labels and score 0.
    """
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase,
                        string.ascii_lowercase)
    lines = docs.select("doc_id", F.transform(F.split(lower, "\n"), _words).alias("lines"))
    vocabulary = sorted({w for t in [*phrases, *statements] for w in t.split()})
    order = by_frequency(lines, vocabulary)
    known = [w for w in order if any(w in s.split() for s in statements)]
    words = lines.select("doc_id", F.flatten("lines").alias("words"), F.transform(
        "lines", lambda line: F.array_intersect(_strings(known), line)).alias("lines"))
    least = min((ceil(threshold * len(set(s.split()))) for s in statements), default=0)
    words = words.select(
        "doc_id", "words", F.filter("lines", lambda line: F.size(line) >= least).alias("lines"),
        F.array_intersect(_strings(known), "words").alias("stated"),
        F.array_intersect(_strings([w for w in order if any(w in p.split() for p in phrases)]),
                          "words").alias("known"))

    def best(statement: str) -> Column:
        template, length = [w for w in order if w in statement.split()], len(statement.split())
        return F.greatest(_best_line(template, threshold),
                          _best_run(template, length + length // 2, threshold))

    found = words.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        *[_places(F.col("words"), p.split(), F.col("known")).alias(f"phrase_{i}")
          for i, p in enumerate(phrases)],
        *[best(s).alias(f"statement_{i}") for i, s in enumerate(statements)])
    by_phrase = [F.when(F.size(f"phrase_{i}") > 0, label)
                 for i, label in enumerate(phrases.values())]
    by_statement = [F.when(F.col(f"statement_{i}") > 0, label)
                    for i, label in enumerate(statements.values())]

    def labels(found_labels: list[Column]) -> Column:
        return F.array_sort(F.array_distinct(F.array_compact(F.array(*found_labels))))

    scores = [F.coalesce(f"statement_{i}", F.lit(0.0)) for i in range(len(statements))]
    scores += [F.when(c.isNotNull(), 1.0).otherwise(0.0) for c in by_phrase]
    return found.select(
        "doc_id", "n_words",
        F.array_sort(F.concat(*[F.col(f"phrase_{i}") for i in range(len(phrases))])).alias("places"),
        labels(by_phrase).alias("phrase_labels"), labels(by_phrase + by_statement).alias("labels"),
        F.array_max(F.array(*scores)).alias("score"))
