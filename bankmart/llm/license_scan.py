"""Find licence statements in documents by their word bigrams."""

from __future__ import annotations

import math
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def full_text(name: str) -> str:
    """The text of a licence without title and copyright line where these vary."""
    return files(__package__).joinpath("licenses", f"{name}.txt").read_text(encoding="utf-8")


#: Licence statements by licence identifier: the notices that licences ask for, the
#: sentences their texts are known by, and full texts.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "You may not use this file except in compliance with the License.", full_text("Apache-2.0")),
    "MIT": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files", full_text("MIT")),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met", full_text("BSD-3-Clause")),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.", full_text("BSD-2-Clause")),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                full_text("GPL-3.0")),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",
                full_text("GPL-2.0")),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3.", full_text("LGPL-3.0")),
    "AGPL-3.0": ("Licensed under the GNU Affero General Public License, version 3.",
                 "The GNU Affero General Public License is a free, copyleft license for software and other kinds "
                 "of works, specifically designed to ensure cooperation with the community"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                full_text("MPL-2.0")),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License.",
                  "the terms and conditions of this Creative Commons Attribution 4.0 International Public License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License.",
                     "the terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 "
                     "International Public License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License.",
                     "the terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 "
                     "International Public License"),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.", full_text("CC0-1.0")),
}


def normalised_words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def bigrams(words: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def _one_of(pairs: set[str]) -> str:
    # Words are letters and digits only, so the pairs need no escapes.
    return "pair -> pair IN (" + ", ".join(f"'{pair}'" for pair in sorted(pairs)) + ")"


def _once(docs: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once for all that follows, as exploded arrays of one element are."""
    return docs.select(*(column for column in docs.columns if column != name), F.explode(F.array(value)).alias(name))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _best_length(marks: Column, size: Column, seen: Callable[[Column], Column]) -> Column:
    """Score and negative length of the best passage that starts where ``marks`` start.

    ``seen`` tells whether a bigram occurs in the passage before.
    """
    def step(state: Column, mark: Column) -> Column:
        new = (~seen(mark)).cast("int")
        return _bound(
            F.struct((state.length + 1).alias("length"), (state.n + new).alias("n"),
                     (state.common + F.when(mark.known, new).otherwise(0)).alias("common"), state.best.alias("best")),
            lambda now: F.struct(
                now.length.alias("length"), now.n.alias("n"), now.common.alias("common"),
                F.when(mark.known, F.greatest(now.best, F.struct(
                    (2 * now.common / (now.n + size)).alias("score"), (-now.length).alias("length"))))
                .otherwise(now.best).alias("best")))

    zero = F.lit(0)
    start = F.struct(zero.alias("length"), zero.alias("n"), zero.alias("common"),
                     F.struct(F.lit(0.0).alias("score"), zero.alias("length")).alias("best"))
    return F.aggregate(marks, start, step, lambda state: state.best)


def _passages(marks: Column, statement: Column, least_score: float) -> Column:
    """Passages of a text that reach the score for one statement, from left to right."""
    def forward(start: Column, longest: Column) -> Column:
        return _bound(_best_length(F.slice(marks, start + 1, longest), statement.size, lambda mark: mark.before >= start),
                      lambda best: F.struct(start.alias("start"), (start - best.length - 1).alias("end"),
                                            best.score.alias("score")))

    def backward(found: Column) -> Column:
        """The best start for the end found."""
        part = F.reverse(F.slice(marks, found.start + 1, found.end - found.start + 1))
        return found.end + _best_length(part, statement.size, lambda mark: mark.after <= found.end).length + 1

    def search(places: Column) -> Column:
        def step(state: Column, place: Column) -> Column:
            free = F.coalesce(F.get(state.found, F.size(state.found) - 1).end < place, F.lit(True))
            dense = F.coalesce(F.get(places, state.at + statement.fewest - 1) - place < statement.longest, F.lit(False))
            reached = F.filter(F.array(forward(place, statement.longest)), lambda found: found.score >= least_score)
            trimmed = F.transform(reached, lambda found: _bound(
                backward(found), lambda start: forward(start, found.end - start + 1)))
            return F.struct((state.at + 1).alias("at"), F.when(free & dense, F.concat(state.found, trimmed))
                            .otherwise(state.found).alias("found"))

        none = F.lit([]).cast("array<struct<start:int,end:int,score:double>>")
        return F.aggregate(places, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda state: state.found)

    places = F.filter(F.transform(marks, lambda mark, i: F.when(mark.known, i)), lambda i: i.isNotNull())
    return _bound(places, search)


def _without_overlaps(found: Column) -> Column:
    """Of overlapping passages, the longest of each licence, and of these the best."""
    def overlap(a: Column, b: Column) -> Column:
        return (a.start <= b.end) & (b.start <= a.end)

    def longer(a: Column, b: Column) -> Column:
        return F.struct(a.end - a.start, a.score, -a.statement) > F.struct(b.end - b.start, b.score, -b.statement)

    longest = F.filter(found, lambda a: ~F.exists(
        found, lambda b: (a.license == b.license) & overlap(a, b) & longer(b, a)))
    ranked = F.array_sort(F.transform(longest, lambda a: F.struct(
        (-a.score).alias("rank"), (a.start - a.end).alias("length"), a.statement.alias("statement"), a.alias("passage"))))
    return F.aggregate(ranked, F.slice(found, 1, 0), lambda kept, a: F.when(
        F.exists(kept, lambda b: overlap(a.passage, b)), kept).otherwise(F.concat(kept, F.array(a.passage))))


def find_licenses(docs: DataFrame, least_score: float = 0.8,
                  templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Passages of documents that state a licence.

    Passages of every ``text``, wherever they start and across line breaks, are compared with each
    statement by Dice's coefficient, twice the common word bigrams over the bigrams of both, each
    counted once. A passage has at most (2 - least_score) / least_score times the words of its
    statement: a longer one without repeats can't reach ``least_score``. Returns one row for each passage
    that reaches it: ``doc_id``, the ``line`` (from 1) in which it starts, its ``license`` and ``score``. Of
    overlapping passages, the longest counts for each licence, and the best score among licences; if
    several have it, the longest, then the first of ``templates``.

    NULL and empty texts and texts of fewer than two words state none. Repeated rows are
    reported each, and an empty table gives an empty result.
    """
    spark, share = docs.sparkSession, least_score / (2 - least_score)
    statements = spark.createDataFrame(
        [(i, name, text) for i, (name, text) in enumerate((name, text) for name, texts in templates.items()
                                                          for text in texts)], "i int, license string, statement string")
    statements = statements.select("i", "license", bigrams(normalised_words(F.col("statement"))).alias("pairs"))
    rare, tests = set(), []
    for i, name, pairs in sorted(statements.collect()):
        known = set(pairs)
        fewest = math.ceil(share * len(known) - 1e-9)
        # A passage that reaches the score lacks some bigrams at most, so it has some of any larger set. Long
        # words are rare in other texts.
        spare = len(known) - fewest
        telling = set(sorted(known, key=lambda pair: (-len(pair), pair))[:spare + max(1, fewest // 4)])
        rare |= telling
        found = F.size(F.array_distinct(F.expr(f"filter(hits, {_one_of(telling)})")))
        tests.append(F.when(found >= len(telling) - spare, F.struct(
            F.lit(i).alias("statement"), F.lit(name).alias("license"), F.lit(len(known)).alias("size"),
            F.lit(fewest).alias("fewest"), F.lit(math.ceil(len(pairs) / share)).alias("longest"),
            F.expr(f"transform(pairs, {_one_of(known)})").alias("known"))))

    texts = _once(docs.select("doc_id", "text"), "words", normalised_words(F.col("text")))
    texts = _once(texts, "pairs", bigrams(F.col("words"))).drop("words")
    texts = _once(texts, "hits", F.expr(f"filter(pairs, {_one_of(rare)})")).where(F.size("hits") > 0)
    texts = _once(texts, "stated", F.filter(F.array(*tests), lambda test: test.isNotNull())).where(F.size("stated") > 0)
    # Where each bigram occurs before and after, from the order of all bigrams.
    texts = _once(texts, "ordered", F.sort_array(F.transform("pairs", lambda pair, i: F.struct(
        pair.alias("pair"), i.alias("i"))))).drop("pairs", "hits")

    def neighbour(x: Column, k: Column, otherwise: int) -> Column:
        other = F.get("ordered", k)
        return F.coalesce(F.when(other.pair == x.pair, other.i), F.lit(otherwise))

    texts = _once(texts, "links", F.sort_array(F.transform("ordered", lambda x, k: F.struct(
        x.i.alias("i"), neighbour(x, k - 1, -1).alias("before"), neighbour(x, k + 1, 2**31 - 1).alias("after")))))
    found = F.flatten(F.transform("stated", lambda statement: F.transform(
        _bound(F.zip_with("links", statement.known, lambda link, known: F.struct(
            link.before.alias("before"), link.after.alias("after"), known.alias("known"))),
            lambda marks: _passages(marks, statement, least_score)),
        lambda x: F.struct(x.start.alias("start"), x.end.alias("end"), x.score.alias("score"),
                           statement.license.alias("license"), statement.statement.alias("statement")))))
    texts = _once(texts.drop("ordered"), "found", found)
    texts = _once(texts, "found", _without_overlaps(F.col("found"))).where(F.size("found") > 0)
    # The number of words up to the end of each line.
    counts = F.aggregate(F.transform(F.split("text", "\n"), lambda line: F.size(normalised_words(line))),
                         F.lit([0]), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
    texts = _once(texts, "ends", counts).select("doc_id", "ends", F.explode("found").alias("found"))
    line = F.size(F.filter("ends", lambda end: end <= F.col("found.start")))
    return texts.select("doc_id", line.alias("line"), "found.license", "found.score")
