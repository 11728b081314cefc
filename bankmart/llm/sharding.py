"""Spread documents over shards by a consistent-hash ring with bounded loads."""

from __future__ import annotations

import hashlib
import math
from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.llm.columns import brought_back, set_aside


def ring(shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted positions of the virtual nodes, and the shard of each."""
    places = sorted((int.from_bytes(hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest(),
                                    "big", signed=True), shard)
                    for shard in range(shards) for point in range(points))
    return np.array([p for p, _ in places], dtype=np.int64), np.array([s for _, s in places])


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows for each shard; without slack they add up to all rows."""
    if slack:
        return [math.ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def fill(loads: dict[int, int], owners: np.ndarray, free: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Place the keys of each arc of the ring; what a full shard can't take moves clockwise.

    ``loads`` has the number of keys before each virtual node. Returns rows of arc, first and
    last rank of the keys in it, their shard, and the slot of the first of them.
    """
    free, taken, placed = list(free), [0] * len(free), []
    waiting = deque((arc, arc, 0, count) for arc, count in sorted(loads.items()))
    while waiting:
        node, arc, first, count = waiting.popleft()
        shard = int(owners[node])
        fits = min(free[shard], count)
        if fits:
            placed.append((arc, first, first + fits - 1, shard, taken[shard]))
            free[shard] -= fits
            taken[shard] += fits
        if count > fits:
            waiting.append(((node + 1) % len(owners), arc, first + fits, count - fits))
    return placed


def assign_shards(docs: DataFrame, shards: int = 40, points: int = 64, slack: float = 0.0) -> DataFrame:
    """Give each row a ``shard`` and a ``slot`` in it, counted from 0 without gaps.

    A row's ``doc_id`` hashes to a place on a ring; it belongs to the next virtual node clockwise
    whose shard is not full. No shard gets more than 1 + ``slack`` times the mean number of rows;
    without slack the counts differ by one at most. Slack lets more rows stay
    where they are when the number of shards changes.

    Only the number of rows before each virtual node is gathered, ``shards * points`` at most.
    Adds the two columns (replacing columns of the same names). Rows without ``doc_id`` and
    repeated rows are spread like all others; an empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    places, owners = ring(shards, points)

    @F.pandas_udf("int")
    def next_node(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, place.to_numpy()) % len(places)).astype("int32")

    # Rows without an id would all fall on one place; their other columns spread them.
    place = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("others"))
    placed = set_aside(docs, "doc_id").withColumn("ring_place", place).withColumn("ring_arc", next_node("ring_place"))
    loads = {row["ring_arc"]: row["count"] for row in placed.groupBy("ring_arc").count().collect()}
    ranges = fill(loads, owners, capacities(sum(loads.values()), shards, slack))
    spark = docs.sparkSession
    ranges = spark.createDataFrame(pd.DataFrame(
        np.array(ranges, dtype=np.int64).reshape(-1, 5), columns=["arc", "first", "last", "shard", "base"]),
        "arc long, first long, last long, shard long, base long")
    rank = F.row_number().over(Window.partitionBy("ring_arc").orderBy("ring_place", "doc_id")) - 1
    ranked = placed.withColumn("ring_rank", rank)
    # At most one range for each virtual node and one more for each time a shard gets full.
    found = ranked.join(F.broadcast(ranges), (F.col("ring_arc") == F.col("arc"))
                        & F.col("ring_rank").between(F.col("first"), F.col("last")))
    return found.select(*brought_back(docs.columns, "doc_id"), F.col("shard").cast("int").alias("shard"),
                        (F.col("base") + F.col("ring_rank") - F.col("first")).alias("slot"))
