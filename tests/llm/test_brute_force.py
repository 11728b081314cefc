"""Sharding, source targets and licence statements against plain versions of their rules."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankmart.llm.license_scan import find_licenses
from bankmart.llm.mixing import source_targets
from bankmart.llm.sharding import assign_shards, ring


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_rows_pass_only_full_shards(spark, slack):
    n, shards, points = 3001, 9, 16
    docs = spark.range(n).withColumnRenamed("id", "doc_id")
    rows = assign_shards(docs, shards, points, slack).withColumn("place", F.xxhash64("doc_id")).collect()
    loads = Counter(row.shard for row in rows)
    most = math.ceil((1 + slack) * n / shards)
    assert sum(loads.values()) == n and max(loads.values()) <= most
    full = {shard for shard, load in loads.items() if load >= (most if slack else n // shards)}
    places, owners = ring(shards, points)
    for row in rows:
        node = int(np.searchsorted(places, row.place)) % len(places)
        while owners[node] != row.shard:
            assert owners[node] in full
            node = (node + 1) % len(places)


def reshared(sizes, weights, most):
    """Share the sum of all sizes by weight, and what is over a cap again, until none is above."""
    total, capped = sum(sizes), set()
    while True:
        left = total - sum(most * sizes[i] for i in capped)
        weight = sum(w for i, w in enumerate(weights) if i not in capped)
        targets = [most * size if i in capped else left * weights[i] / weight for i, size in enumerate(sizes)]
        above = {i for i, size in enumerate(sizes) if i not in capped and targets[i] > most * size}
        if not above:
            return targets
        capped |= above


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(5)
    for n in (1, 2, 5, 12):
        sizes = [int(10 ** rng.uniform(0, 5)) for _ in range(n)]
        names = [f"s{i:02}" for i in range(n - 1)] + [None]
        table = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
        found = {row.source: row.target for row in source_targets(table).collect()}
        expected = reshared(sizes, [(5, 2, 1)[i % 3] for i in range(n)], 3)
        assert [found[name] for name in names] == pytest.approx(expected)


def best_dice(words, statement, longest):
    """Best Dice coefficient of any passage with the statement, by trying all of them."""
    known = set(zip(statement, statement[1:]))
    pairs = list(zip(words, words[1:]))
    best = 0.0
    for start in range(len(pairs)):
        for end in range(start + 1, min(len(pairs), start + longest) + 1):
            passage = set(pairs[start:end])
            best = max(best, 2 * len(passage & known) / (len(passage) + len(known)))
    return best


def test_statements_are_found_where_any_passage_reaches_the_score(spark):
    # Made-up words in place of a licence text.
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(60)]
    statement = vocabulary[:14]
    texts = []
    for _ in range(150):
        words = list(statement)
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(2)] = rng.choices(vocabulary, k=rng.randrange(2))
        texts.append(rng.choices(vocabulary, k=rng.randrange(9)) + words + rng.choices(vocabulary, k=rng.randrange(9)))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row.score for row in find_licenses(docs, 0.8, {"own": (" ".join(statement),)}).collect()}
    longest = math.ceil((len(statement) - 1) * 1.5)
    best = {i: best_dice(words, statement, longest) for i, words in enumerate(texts)}
    assert set(found) == {i for i, score in best.items() if score >= 0.8}
    assert 20 < len(found) < 140
    assert all(0.8 <= score <= best[i] + 1e-9 for i, score in found.items())
