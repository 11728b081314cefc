"""Mix the sources of a corpus to target weights by repeating or thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.llm.columns import brought_back, set_aside
from bankmart.session import materialize

#: Series of random draws tried for each source.
SERIES = 32
#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1),
                   most_repeats: int = 3) -> DataFrame:
    """Words to take from each source.

    ``sources`` has one row per source with ``source`` and ``source_size``. Sources in order
    of their names, NULL last, weigh ``weights``, repeating, and share the sum of all sizes by
    weight. A target stops at ``most_repeats`` times its source's size, and what is over is
    shared again among the others by weight. The result is the level at which all targets,
    ``least(cap, level * weight)``, add up to the sum; sources reach their caps in the order of
    cap / weight, so running sums in that order find it: the first source that stays below its cap sets it. Adds ``target`` (0 where all are empty).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    table = (sources.withColumn("weight", weight.cast("double"))
             .withColumn("cap", most_repeats * F.col("source_size").cast("double"))
             .withColumn("total", F.sum("source_size").over(everything).cast("double")))
    # Before: the caps of the sources that reach theirs earlier. Open: the weight of the rest.
    before = F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.col("total") - F.coalesce(before, F.lit(0.0))) / open_weight
    table = table.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    table = table.withColumn("level", F.max("level").over(everything))
    return table.select("source", "source_size", F.coalesce(
        F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3,
             seed: int = 17) -> DataFrame:
    """How often the mix repeats each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. A source's repetition rate is its
    target over its size in words. Each document is taken floor(rate) times, and once more with
    the probability of the remaining fraction, decided by a hash of its id, text and ``seed``, so
    that reruns agree. Of ``SERIES`` such series of draws each source uses the one that brings it
    nearest to its target, which matters for sources with few or very long documents. Returns the
    columns of ``docs`` and ``size``, ``source_size``, ``target`` and ``repeats`` (these replace
    columns of the same names).

    NULL and empty texts have size 0; a NULL source is a source of its own; one without words
    has the rate 0. Identical repeated rows are decided alike.
    """
    docs = docs.drop("size", "source_size", "target", "repeats")
    used = ("doc_id", "text", "source")
    sized = set_aside(docs, *used).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = materialize(source_targets(sources, weights, most_repeats).withColumn("rate", rate)
                          .withColumnRenamed("source", "mixed_source"), "source-targets")
    same_source = F.col("source").eqNullSafe(F.col("mixed_source"))
    identity = F.xxhash64("doc_id", "text")

    def extra(series: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "identity", series), 11) / float(2**53)
        return (draw < F.col("rate") - F.floor("rate")).cast("long")

    drawn = (sized.select("source", "size", identity.alias("identity")).join(targets, same_source)
             .groupBy("mixed_source", "source_size", "target", "rate")
             .agg(*(F.sum(F.col("size") * extra(F.lit(i))).alias(f"extra_{i}") for i in range(SERIES))))
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"extra_{i}") - wanted), F.lit(i).alias("series"))
                                    for i in range(SERIES))))["series"]
    chosen = materialize(drawn.select("mixed_source", "source_size", "target", "rate",
                                      nearest.alias("series")), "source-series")
    return (sized.withColumn("identity", identity).join(chosen, same_source)
            .withColumn("repeats", F.floor("rate") + extra(F.col("series")))
            .select(*brought_back(docs.columns, *used), "size", "source_size", "target", "repeats"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3,
                seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as :func:`plan_mix` says, columns unchanged."""
    own = docs.select("doc_id", "text", "source", F.struct("*").alias("own"))
    plan = plan_mix(own, weights, most_repeats, seed)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))
    return plan.select("own", copies.alias("copy")).select("own.*")
