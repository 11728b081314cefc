"""Deduplication operators against brute-force versions on small made-up texts."""

import random

import pytest

from bankmart.llm import repeats
from bankmart.llm.minhash_dedup import drop_near_duplicates, near_duplicate_groups
from bankmart.llm.substring_dedup import remove_repeated_passages
from bankmart.llm.suffix_dedup import remove_repeated_strings

SCHEMA = "doc_id long, text string, n_words string"


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") + str(rng.randrange(60)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared passages, copies, near copies, and odd ones."""
    base, passage = words(1, 200), words(2, 60)
    near = [base[:i] + ["changed"] + base[i + 1:] for i in (20, 90, 150)]
    texts = [None, "", "  \n", "one two", "One TWO", " ".join(base), " ".join(base), *map(" ".join, near),
             " ".join(words(3, 40) + passage + words(4, 30)), "x " + "\t".join(passage), "a " * 300,
             "é漢🎉" * 300, "é漢🎉" * 150, " ".join(words(5, 5000))]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    return [*rows, rows[5], (None, " ".join(base), None)]


@pytest.fixture(params=[2048, 2], ids=["groups in memory", "large groups"])
def group_runs(request, monkeypatch):
    """Both ways of searching a group of texts with the same anchor."""
    monkeypatch.setattr(repeats, "GROUP_RUNS", request.param)
    monkeypatch.setattr(repeats, "TEXT_BYTES", 1000)


def test_passages_of_earlier_documents_go(spark, rows, group_runs):
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), min_words=20, prefix_words=5).collect()
    assert len(got) == len(rows)
    split = {i: (text or "").split() for i, text, _ in rows if i is not None}
    first = {}
    for i, found in sorted(split.items()):
        for at in range(len(found) - 19):
            first.setdefault(tuple(found[at:at + 20]), i)
    for row in got:
        if row.doc_id is None:
            assert row.n_removed == 0
            continue
        found = split[row.doc_id]
        gone = {at + k for at in range(len(found) - 19) if first[tuple(found[at:at + 20])] < row.doc_id
                for k in range(20)}
        assert (row.n_words, row.n_removed) == (len(found), len(gone))
        assert (row.text or "").split() == [w for k, w in enumerate(found) if k not in gone]


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_strings_go(spark, rows, keep_first, group_runs):
    rows = [row for row in dict.fromkeys(rows) if row[0] is not None]
    got = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA), min_bytes=100, keep_first=keep_first).collect()
    data = {i: (text or "").encode() for i, text, _ in rows}
    places = {}
    for i, text in sorted(data.items()):
        for at in range(len(text) - 99):
            places.setdefault(text[at:at + 100], []).append((i, at))
    for row in got:
        text, gone = data[row.doc_id], set()
        for at in range(len(text) - 99):
            found = places[text[at:at + 100]]
            if len(found) > 1 and not (keep_first and found[0] == (row.doc_id, at)):
                gone.update(range(at, at + 100))
        assert (row.n_bytes, row.n_removed) == (len(text), len(gone))
        assert row.n_spans == sum(k - 1 not in gone for k in gone)
        assert row.kept == bytes(b for k, b in enumerate(text) if k not in gone)


def test_near_duplicates_form_groups(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {row.doc_id: row for row in near_duplicate_groups(docs).collect()}
    assert [got[i].component_id for i in (5, 6, 7, 8, 9)] == [5] * 5
    assert (got[3].component_id, got[4].component_id) == (3, 3)
    assert [got[i].component_id for i in (0, 1, 2)] == [0, 1, 2]
    assert (got[13].component_id, got[14].component_id) == (13, 14)
    assert got[0].n_shingles == 0 and got[3].n_shingles == 1
    assert got[None].component_id is None and got[None].kept
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert not {4, 6, 7, 8, 9} & {row.doc_id for row in kept.collect()}


def test_large_group_of_near_copies(spark):
    base = words(9, 120)
    rng = random.Random(0)
    texts = []
    for _ in range(400):
        copy = list(base)
        for at in rng.sample(range(120), rng.randrange(6)):
            copy[at] = f"new{rng.random()}"
        texts.append(copy)
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    part = list(range(400))
    for i in range(400):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if part[i] != part[j] and 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == dict(enumerate(part))


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_strings, near_duplicate_groups])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
