"""Benchmark passages in documents, against a brute-force search."""

import random
import re

import pytest

from bankmart.llm import decontamination
from bankmart.llm.decontamination import drop_contaminated, find_benchmark_text

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    found, hit, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(len(item), window)
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        at = [i for i in range(len(found) - size + 1) if tuple(found[i:i + size]) in windows]
        hit |= {i + k for i in at for k in range(size)}
        ids |= {str(item_id)} if at and item_id is not None else set()
    return len(found), len(hit), sorted(ids)


@pytest.fixture(scope="module")
def tables():
    """Made-up items and documents that hold parts of them, whole short items, and odd rows."""
    rng = random.Random(11)
    vocabulary = ["alpha", "beta", "gamma", "delta", "été", "7", "漢字", "x"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 30))) for _ in range(40)]
    items = [*enumerate(texts), (3, texts[3]), (77, texts[5]), (None, texts[6]), (90, None), (91, ""), (92, "?!"),
             (93, "Whole Item")]
    docs = [None, "", "...", "the whole-item, that is", "wholeitem", "whole", texts[8], texts[8].upper()]
    for _ in range(80):
        parts = [rng.choice(texts).split() for _ in range(3)]
        docs.append(", ".join(" ".join(p[rng.randrange(len(p)):]) for p in parts) + rng.choice(["", " alpha ", " zzz"]))
    docs.append(" ".join(rng.choice(vocabulary) for _ in range(5000)))
    return items, [(i % 85, text, "kept") for i, text in enumerate(docs)]


@pytest.mark.parametrize(("window", "block", "shard"), [(4, 1 << 22, 1 << 23), (10, 700, 100), (6, 1 << 22, 900)])
def test_all_passages_are_found(spark, tables, monkeypatch, window, block, shard):
    items, docs = tables
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard)
    got = find_benchmark_text(spark.createDataFrame(docs, "doc_id long, text string, items string"),
                              spark.createDataFrame(items, "item_id long, text string"), window).collect()
    want = sorted((i, text or "", *brute_force(text, items, window)) for i, text, _ in docs)
    assert sorted((r.doc_id, r.text or "", r.n_words, r.n_hit, r["items"]) for r in got) == want
    texts = {str(i): words(text) for i, text in items}
    for row in got:
        found = words(row.text)
        for match in row.matches:
            if match.item_id is not None and match.item_id not in ("3", "77"):
                item = texts[match.item_id]
                assert (found[match.start:match.start + match.words]
                        == item[match.item_start:match.item_start + match.words])
                before, there = match.start - 1, match.item_start - 1
                assert before < 0 or there < 0 or found[before] != item[there]


def test_clean_documents_stay_as_they_are(spark, tables):
    items, docs = tables
    docs = spark.createDataFrame(docs, "doc_id long, text string, matches string")
    items = spark.createDataFrame(items, "item_id long, text string")
    clean = drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert {r.matches for r in clean.collect()} == {"kept"}
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert find_benchmark_text(docs.limit(0), items).count() == 0
