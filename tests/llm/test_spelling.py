"""Spelling variants against a comparison of all pairs of made-up words."""

import random

from bankmart.llm.spelling import spelling_variants, word_counts


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_match_all_pairs(spark):
    rng = random.Random(13)
    stems = ["".join(rng.choice("abeé") for _ in range(rng.randrange(6, 9))) for _ in range(60)]
    words = set(stems) | {"colour", "color", "colours", "colonr", "aaaaaa", "aaaaaaa", "ÿÿÿÿÿÿ", "ÿÿÿÿÿ÷", "漢字漢字漢字"}
    for stem in stems:
        for _ in range(6):
            at = rng.randrange(len(stem))
            words.add(stem[:at] + rng.choice(["", "a", "z", "é"]) + stem[at + rng.randrange(2):])
    counts = {w: rng.choice([1, 5, 5, 7, 30, 30, 200, 5000]) for w in sorted(words)}
    got = {r.word: r for r in spelling_variants(
        spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert set(got) == set(counts)
    forms = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        assert (got[word].n, got[word].n_near) == (n, len(others))
    for word in counts:
        assert (got[word].form, got[word].form_n) == (forms[word], counts.get(forms[word]))
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root


def test_counts_leave_out_short_and_rare_words(spark):
    words = ["letter"] * 5 + ["rarely"] * 4 + ["short"] * 9 + [None] * 9
    counts = word_counts(spark.createDataFrame([(w,) for w in words], "word string"))
    assert [tuple(r) for r in counts.collect()] == [("letter", 5)]
    assert spelling_variants(counts.limit(0)).count() == 0
