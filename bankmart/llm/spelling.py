"""Group spelling variants of words: those that differ by one letter put in, left out or replaced.

A word is seen as the set of its letters, the second ``e`` being another element than the first.
One edit changes at most two elements of that set. The letters are dealt into ``PARTS`` parts, so
two such words agree in all parts but two at most. A word gets one signature for every two parts
left out, made of the letters in the remaining ones; near words have a signature in common, and
an equi-join finds them. Near words also agree in the first or in the last half of their letters,
which the join compares as well. Only pairs whose edit distance is one are kept.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.session import materialize

#: Parts that the letters are dealt into; a word has one signature for every two of them.
PARTS = 4


def word_counts(words: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: how often each word of the column ``word`` occurs, short and rare ones left out.

    NULL is no word.
    """
    return (words.where(F.char_length("word") >= min_letters).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def _signatures(word: Column) -> Column:
    """One number for every two parts left out, from the sorted letters in the others."""
    letters = F.array_sort(F.split(word, ""))
    parts = [F.xxhash64(F.lit(p), F.array_join(F.filter(letters, lambda c: F.ascii(c) % PARTS == p), ""))
             for p in range(PARTS)]
    return F.array(*[F.xxhash64(F.lit(f"{out}"), *[parts[p] for p in range(PARTS) if p not in out])
                     for out in combinations(range(PARTS), 2)])


def _keyed(words: DataFrame, shorter: Column) -> DataFrame:
    """A row for each signature and end of a word; half of ``shorter`` letters must agree there."""
    half = F.floor(shorter / 2).cast("int")
    ends = F.array(F.struct(F.lit(0), F.substring("word", F.lit(1), half)),
                   F.struct(F.lit(1), F.substring("word", -half, half)))
    return (words.select("word", "n", "signatures", shorter.alias("shorter"), F.explode(ends).alias("end"))
            .select("word", "n", "shorter", "end", F.explode("signatures").alias("signature"))
            .select("word", "n", F.xxhash64("signature", "shorter", "end").alias("key")))


def near_words(counts: DataFrame) -> DataFrame:
    """``word, near, near_n``: all ordered pairs of near words, from distinct ``word, n``."""
    words = materialize(counts.select("word", "n", _signatures(F.col("word")).alias("signatures")), "signatures")
    length = F.char_length("word")
    # The shorter word of a pair, or either of two equally long ones, meets the other by its own length.
    short = _keyed(words, length)
    other = short.unionByName(_keyed(words, length - 1)).select(
        "key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    same_length = F.char_length("near") == length
    pairs = (short.join(other, "key")
             .where((~same_length | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
             .select("word", "n", "near", "near_n").distinct())
    pairs = materialize(pairs, "near-words")
    return pairs.select("word", "near", "near_n").unionByName(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def spelling_variants(counts: DataFrame, times: int = 5) -> DataFrame:
    """The usual spelling of every word, from distinct ``word, n`` (text and long, none NULL).

    Returns ``word, n, n_near, form, form_n, root``. ``n_near`` counts the near words. ``form`` is
    the most frequent of them (ties: the first in code-point order), if it occurs at least ``times``
    times as often as the word, else NULL. ``root`` is where following forms ends: the word itself
    if it has none. An empty table gives an empty one.
    """
    counts = materialize(counts.select("word", "n"), "word-counts")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = F.col("best.near_n") >= times * F.col("n")
    words = materialize(counts.select("word", "n").join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, F.col("best.near_n")).alias("form_n")),
        "spellings")
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Every step doubles the number of forms followed; counts grow along them, so there is an end.
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
