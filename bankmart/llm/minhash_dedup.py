"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Sketches come from fast similarity sketching: in each round every shingle is hashed to
one of the sketch's bins and the first, smallest value per bin stays; after as many rounds as
there are bins, each further round serves one bin, so that no bin is left empty. Documents whose
sketches agree in a band of coordinates become candidates, and every link is confirmed on
the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.sequences import Fingerprints, mix, shingle_set, utf8
from bankmart.operators.components import connected_components
from bankmart.session import materialize

#: Coordinates of a sketch, and how many of them form one band. At a similarity of 0.75 two
#: documents agree in none of the 32 bands with a probability of five in a million.
BINS, ROWS = 128, 4
#: Shingles of the documents that are compared with each other at once, about.
BLOCK = 1_000_000

SKETCHES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One value for each of the ``BINS`` coordinates of a non-empty set."""
    least = np.full(BINS, 2**64 - 1, dtype=np.uint64)
    at, n = 0, len(shingles)
    while at < 2 * BINS:
        rounds = np.arange(at, min(2 * BINS, at + 1 + 2048 // n), dtype=np.uint64)[:, None]
        values = mix(shingles[None, :] + mix(rounds + np.uint64(1)))
        bins = np.where(rounds < BINS, values >> np.uint64(57), rounds - np.uint64(BINS))
        # Earlier rounds win; within a round the smallest hash.
        values = (rounds << np.uint64(49)) | (values & np.uint64(2**49 - 1))
        np.minimum.at(least, bins.ravel().astype(np.int64), values.ravel())
        at += len(rounds)
        if least.max() < 2**64 - 1:
            break
    return least


def _describe(shingles: np.ndarray) -> tuple[int, int, list]:
    """Fingerprint of the whole set, and band keys."""
    if len(shingles) == 0:
        return 0, 0, []
    values = mix(sketch(shingles) + np.arange(1, BINS + 1, dtype=np.uint64))
    bands = mix(values.reshape(-1, ROWS).sum(axis=1))
    whole = np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()])
    return (*whole.view(np.int64).tolist(), bands.view(np.int64).tolist())


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def describe(batches):
        prints = Fingerprints()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                shingles = shingle_set(utf8(text), words, prints)
                rows.append((len(shingles), *_describe(shingles)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, kinds)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.mapInArrow(describe, SKETCHES)


def link_sets(ids: list[int], sets: list[np.ndarray], n_left: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of which one is among the first ``n_left``.

    Every link given was confirmed on the full sets; those between documents that others
    already connect are left out.
    """
    sizes = np.array([len(one) for one in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    part = np.arange(len(ids))
    links = []
    for i in range(n_left):
        if (part == part[0]).all():
            break
        held = np.zeros(len(distinct), dtype=np.int32)
        held[codes[starts[i]:starts[i] + sizes[i]]] = 1
        common = np.add.reduceat(held[codes], starts)
        similar = 100 * common >= percent * (sizes + sizes[i] - common)
        for other in np.unique(part[similar & (part != part[i])]):
            j = int(np.flatnonzero(similar & (part == other))[0])
            links.append((ids[i], ids[j]))
            part[part == other] = part[i]
    return links


def _links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links from rows ordered by group (``component``, ``low``, ``high``)."""
    def confirm(batches):
        prints = Fingerprints()
        key, left, right = None, [], []

        def finish():
            rows = left + right
            if left and len(rows) > 1:
                return link_sets([i for i, _ in rows], [one for _, one in rows], len(left), percent)
            return []

        found = []
        for batch in batches:
            groups = zip(*(batch.column(i).to_pylist() for i in range(5)), batch.column(5))
            for *group, block, doc_id, text in groups:
                if group != key:
                    found += finish()
                    key, left, right = group, [], []
                (left if block == group[1] else right).append((doc_id, shingle_set(utf8(text), words, prints)))
        found += finish()
        yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()),
                                          pa.array([b for _, b in found], pa.int64())], names=["a", "b"])

    return members.mapInArrow(confirm, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Link documents that share at least ``percent`` % of their distinct shingles.

    ``docs`` needs ``doc_id`` (long, one text each) and ``text``. A text with fewer than
    ``shingle_words`` words counts as one shingle; case of A-Z is ignored. Returns for each row
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is its own). NULL texts and texts without words link with nothing,
    nor do rows without ``doc_id``, which have no ``component_id`` and are kept.
    Identical repeated rows get the same result. An empty table gives an empty result.

    Equal sets are linked first, and one document stands for them. Documents that share a band
    with others form clusters, and all documents of a cluster are compared on their full
    sets, block by block, so that a task holds two blocks at most however large the cluster.
    """
    docs = docs.select("doc_id", "text")
    sketches = materialize(_sketches(docs, shingle_words), "sketches")
    usable = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    same_set = ["n_shingles", "set_a", "set_b"]
    equal = materialize(usable.groupBy(*same_set).agg(F.min("doc_id").alias("standing_for")), "equal-sets")
    distinct = usable.join(equal.select(F.col("standing_for").alias("doc_id")), "doc_id", "left_semi")
    buckets = materialize(distinct.select("doc_id", "n_shingles", F.explode("bands").alias("band")), "bands")
    pivots = materialize(buckets.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
                         .where(F.col("pivot") != F.col("last")).select("band", "pivot"), "pivots")
    shared = materialize(buckets.join(pivots, "band").groupBy("doc_id", "pivot")
                         .agg(F.first("n_shingles").alias("n_shingles")), "shared-bands")
    clusters = connected_components(shared.select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")))
    members = materialize(shared.select("doc_id", "n_shingles").distinct()
                          .join(clusters, F.col("doc_id") == F.col("node")), "clusters")
    blocks = materialize(members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks")), "blocks")
    members = members.join(blocks, "component").select(
        "doc_id", "component", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (docs.join(members, "doc_id").select("*", other.alias("other"))
             .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "doc_id", "text"))
    group = ["component", "low", "high"]
    links = _links(pairs.repartition(*group).sortWithinPartitions(*group), shingle_words, percent)
    groups = connected_components(links)

    standing = equal.join(groups, F.col("standing_for") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "standing_for").alias("reached"))
    own = F.when(F.col("n_shingles") > 0, F.col("reached")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", *same_set).join(standing, same_set, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, columns unchanged.

    Rows without ``doc_id`` stay; rows that share a ``doc_id`` stay or go together.
    """
    groups = near_duplicate_groups(docs, shingle_words, percent)
    dropped = groups.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
