"""Find long stretches that texts share, without comparing texts pairwise.

Every ``window`` of symbols (words or bytes) is represented by its *anchor*: the
short stretch inside it whose fingerprint is smallest. Equal windows have equal
anchors at equal distances, so only windows with a common anchor can be equal, and
neighbouring windows mostly share theirs. A *run* is such a group of neighbours; there
are a few runs for every hundred symbols. Runs are grouped by anchor first, and equal runs
of a group are settled at once.

Where a group's runs differ, the suffixes that start their windows are put in order in memory.
Suffixes that agree for a whole window are neighbours there, in the order of their places, so the
closest suffix with a smaller place comes directly before.

A group of more than ``GROUP_RUNS`` runs may not fit into memory. It is split by longer common
texts: its runs are cut into *blocks* of a few neighbouring windows, which are grouped in the same
way by the text that all windows of a block have in common, and blocks at the ends of a repeat into
single windows. These groupings are counts and minimums that Spark pre-aggregates, so a passage in a
third of all documents costs no task more than its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.llm.sequences import (BYTE_CODES, HIGH_HALF, LOW_HALF, Fingerprints,
                                    sliding_minimum, utf8, word_bounds, word_codes)
from bankmart.session import materialize

RUNS = "doc_id long, start int, windows int, anchor long, content long"
WINDOWS = "doc_id long, start int, anchor long, content long"
SEGMENTS = "doc_id long, start int, windows int, anchor long, segment binary"
SHARED = "doc_id long, start int, windows int, first_doc long, first_start int, copies long"

#: Runs of one anchor whose suffixes are put in order together, in memory.
GROUP_RUNS = 2048
#: Bytes of text after which the groups read so far are put in order.
TEXT_BYTES = 1 << 18


def _symbols(text, unit: str, prints: Fingerprints) -> np.ndarray:
    data = utf8(text)
    return word_codes(data, prints)[0] if unit == "word" else BYTE_CODES[data]


def _runs(sums: np.ndarray, window: int, gram: int, prints: Fingerprints):
    """Starts, window counts, places of the anchor and its fingerprints of a text's runs."""
    grams = prints.windows(sums, gram)
    place = np.arange(len(grams), dtype=np.uint64)
    least = sliding_minimum((grams & HIGH_HALF) | place, window - gram + 1) & LOW_HALF
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    at = least[starts].astype(np.int64)
    return starts, np.diff(np.append(starts, len(least))), at, grams[at]


def _blocks(starts: np.ndarray, counts: np.ndarray, at: np.ndarray, window: int, size: int):
    """Cut runs into blocks of up to ``size`` windows at fixed distances from the anchor.

    Returns starts and window counts of the blocks, and where the text begins that every
    block at this distance has in common; it is ``window - size + 1`` symbols long.
    """
    far, near = (at - starts) // size, (at - starts - counts + 1) // size
    pieces = far - near + 1
    run = np.repeat(np.arange(len(starts)), pieces)
    distance = far[run] - (np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    common = at[run] - distance * size
    first = np.maximum(starts[run], common - size + 1)
    last = np.minimum(starts[run] + counts[run] - 1, common)
    return first, last - first + 1, common


def _table(doc_ids, starts, windows, anchors, contents) -> pa.RecordBatch:
    columns = {"doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(starts.astype(np.int32))}
    if windows is not None:
        columns["windows"] = pa.array(windows.astype(np.int32))
    columns["anchor"] = pa.array(anchors.view(np.int64))
    columns["content"] = pa.array(contents.view(np.int64))
    return pa.RecordBatch.from_pydict(columns)


def _emit(parts: list, ids: list) -> pa.RecordBatch:
    """One batch from several texts' arrays; the last but two may be None throughout."""
    doc_ids = np.repeat(np.array(ids, dtype=np.int64), [len(part[0]) for part in parts])
    joined = [None if column[0] is None else np.concatenate(column) for column in zip(*parts)]
    return _table(doc_ids, *joined)


def _grouped(rows: Iterator, limit: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Batches of bounded size from (doc_id, arrays) pairs."""
    parts, ids, size = [], [], 0
    for doc_id, part in rows:
        parts.append(part)
        ids.append(doc_id)
        size += len(part[0])
        if size >= limit:
            yield _emit(parts, ids)
            parts, ids, size = [], [], 0
    if parts:
        yield _emit(parts, ids)


def _opened(batches: Iterator, unit: str, prints: Fingerprints) -> Iterator:
    """Id, symbols, and starts and window counts of the open stretches of each document."""
    for batch in batches:
        for doc_id, text, stretches in zip(*(batch.column(i) for i in range(3))):
            yield (doc_id.as_py(), _symbols(text, unit, prints),
                   *(stretches.values.field(i).to_numpy() for i in range(2)))


def _segments(batches: Iterator, unit: str, window: int) -> Iterator[pa.RecordBatch]:
    """The text of each open run, from documents with lists of starts, window counts and anchors."""
    def batch_of(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in
             zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()))],
            names=["doc_id", "start", "windows", "anchor", "segment"])

    rows, size = [], 0
    for batch in batches:
        for doc_id, text, runs in zip(*(batch.column(i) for i in range(3))):
            data = utf8(text)
            raw, doc_id = data.tobytes(), doc_id.as_py()
            start, windows, anchor = (runs.values.field(i).to_numpy() for i in range(3))
            begin, end = start, start + windows - 1 + window
            if unit == "word":
                firsts, lasts = word_bounds(data)
                begin, end = firsts[begin], lasts[end - 1]
            for row in zip(start.tolist(), windows.tolist(), anchor.tolist(), begin.tolist(), end.tolist()):
                rows.append((doc_id, *row[:3], raw[row[3]:row[4]]))
                size += row[4] - row[3]
                if size >= 4 << 20:
                    yield batch_of(rows)
                    rows, size = [], 0
    if rows:
        yield batch_of(rows)


def _whole_groups(batches: Iterator) -> Iterator[pa.Table]:
    """Rows sorted by anchor, cut between anchors into tables with about ``TEXT_BYTES`` of text."""
    held, size, last = [], 0, None
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        before = np.append(0, np.cumsum(pc.binary_length(batch.column("segment")).to_numpy(), dtype=np.int64))
        begin = 0
        for at in np.flatnonzero(np.append(anchors[:1] != last, anchors[1:] != anchors[:-1])).tolist():
            if size + before[at] - before[begin] >= TEXT_BYTES:
                yield pa.Table.from_batches([*held, batch.slice(begin, at - begin)])
                held, size, begin = [], 0, at
        held.append(batch.slice(begin))
        size += before[-1] - before[begin]
        last = anchors[-1] if len(anchors) else last
    if size:
        yield pa.Table.from_batches(held)


def _suffix_order(data: np.ndarray, at: np.ndarray, unit: str, window: int,
                  prints: tuple[Fingerprints, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and which of them agree with the one before for a whole window.

    The order is that of the first eight bytes, or of the first word's code; suffixes that agree there
    are ordered by the fingerprint of their window, and equal ones by place.
    """
    if unit == "word":
        symbols = word_codes(data, prints[0])[0]
        heads = symbols[at]
    else:
        symbols = BYTE_CODES[data]
        heads = np.zeros(len(at), np.uint64)
        for k in range(8):
            heads = (heads << np.uint64(8)) | data[at + min(k, window - 1)]
    whole = prints[0].stretch(prints[0].sums(symbols), at, at + window)
    order = np.lexsort((whole, heads))
    same = np.zeros(len(at), bool)
    same[1:] = (whole[order[1:]] == whole[order[:-1]]) & (heads[order[1:]] == heads[order[:-1]])
    # A second fingerprint confirms what the first one finds equal.
    found = np.flatnonzero(same)
    sums = prints[1].sums(symbols)
    here, before = at[order[found]], at[order[found - 1]]
    same[found] = prints[1].stretch(sums, here, here + window) == prints[1].stretch(sums, before, before + window)
    return order, same


def _previous_factors(table: pa.Table, unit: str, window: int, prints: tuple[Fingerprints, ...]) -> pa.RecordBatch:
    """The longest stretches of each run that also occur elsewhere in its group, and where first."""
    doc_id, start, windows = (table.column(name).to_numpy() for name in ("doc_id", "start", "windows"))
    windows = windows.astype(np.int64)
    data = np.frombuffer((b" " if unit == "word" else b"").join(table.column("segment").to_pylist()), np.uint8)
    run = np.repeat(np.arange(len(windows)), windows)
    inside = np.arange(len(run)) - (np.cumsum(windows) - windows)[run]
    lengths = windows - 1 + window
    order, same = _suffix_order(data, (np.cumsum(lengths) - lengths)[run] + inside, unit, window, prints)

    # Of equal suffixes the first in order has the smallest place.
    heads = np.flatnonzero(~same)
    sizes = np.diff(np.append(heads, len(order)))
    first, copies = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    first[order], copies[order] = np.repeat(order[heads], sizes), np.repeat(sizes, sizes)

    # Windows in a row whose first occurrences are in a row, too, belong to one factor.
    at = np.flatnonzero(copies > 1)
    source = first[at]
    new = np.ones(len(at), bool)
    new[1:] = ((np.diff(at) != 1) | (np.diff(source) != 1) | (np.diff(run[at]) != 0)
               | (np.diff(run[source]) != 0) | (np.diff(copies[at]) != 0))
    begin = np.flatnonzero(new)
    at, source, count = at[begin], source[begin], np.diff(np.append(begin, len(new)))
    return pa.RecordBatch.from_pydict({
        "doc_id": doc_id[run[at]], "start": (start[run[at]] + inside[at]).astype(np.int32),
        "windows": count.astype(np.int32), "first_doc": doc_id[run[source]],
        "first_start": (start[run[source]] + inside[source]).astype(np.int32), "copies": copies[at]})


def _in_suffix_order(docs: DataFrame, runs: DataFrame, unit: str, window: int) -> DataFrame:
    """Stretches that the runs of one anchor share; no anchor has more than ``GROUP_RUNS`` runs."""
    def cut(batches):
        yield from _segments(batches, unit, window)

    def search(batches):
        prints = Fingerprints(), Fingerprints(0xD6E8FEB86659FD93)
        for table in _whole_groups(batches):
            yield _previous_factors(table, unit, window, prints)

    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("open"))
    return (docs.join(runs, "doc_id").mapInArrow(cut, SEGMENTS)
            .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
            .mapInArrow(search, SHARED))


def shared_windows(docs: DataFrame, unit: str, window: int, gram: int,
                   by_document: bool) -> DataFrame:
    """Every stretch of at least ``window`` symbols that occurs more than once.

    ``docs`` has ``doc_id`` (long) and ``text``. ``unit`` is ``word`` or ``byte``.
    Returns ``doc_id, start, windows, first_doc, first_start, copies``: ``windows``
    consecutive windows from symbol ``start`` on, which also occur from symbol
    ``first_start`` of document ``first_doc`` on, the earliest of their occurrences.
    With ``by_document`` only stretches that a document with a smaller id holds are
    returned; otherwise all stretches with two or more occurrences, the first included
    (``copies`` counts those known to be equal, at least two). Documents without an id
    and texts shorter than a window have none.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    size = max(1, window // 8)
    place = F.struct("doc_id", "start")

    def find_runs(batches):
        prints = Fingerprints()

        def rows():
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    symbols = _symbols(text, unit, prints)
                    if len(symbols) >= window:
                        sums = prints.sums(symbols)
                        starts, counts, _, anchors = _runs(sums, window, gram, prints)
                        yield doc_id.as_py(), (starts, counts, anchors, prints.stretch(
                            sums, starts, starts + counts - 1 + window))

        yield from _grouped(rows())

    def find_blocks(batches):
        prints = Fingerprints()

        def rows():
            for doc_id, symbols, open_starts, _ in _opened(batches, unit, prints):
                sums = prints.sums(symbols)
                starts, counts, at, _ = _runs(sums, window, gram, prints)
                chosen = np.isin(starts, open_starts)
                starts, counts, common = _blocks(starts[chosen], counts[chosen], at[chosen], window, size)
                yield doc_id, (starts, counts, prints.stretch(sums, common, common + window - size + 1),
                               prints.stretch(sums, starts, starts + counts - 1 + window))

        yield from _grouped(rows())

    def find_windows(batches):
        prints = Fingerprints()
        second = Fingerprints(0xD6E8FEB86659FD93)

        def rows():
            for doc_id, symbols, starts, counts in _opened(batches, unit, prints):
                at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                at = at[at + window <= len(symbols)]
                yield doc_id, (at, None, *(
                    p.stretch(p.sums(symbols), at, at + window) for p in (prints, second)))

        yield from _grouped(rows())

    def settle(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Rows whose anchor repeats, with the earliest equal row, and those that may share a part."""
        # Groups are written before they are joined: a join of two plain exchanges can split a
        # group that holds a large share of all rows over many tasks.
        anchors = materialize(
            rows.groupBy("anchor")
            .agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
            .where(F.col("n") > 1), f"{name}-anchors")
        repeated = materialize(rows.join(anchors, "anchor"), f"{name}-repeated")
        contents = materialize(repeated.groupBy("anchor", "content").agg(
            F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")), f"{name}-contents")
        repeated = materialize(repeated.join(contents, ["anchor", "content"]), f"{name}-settled")
        # Rows may differ from all others as a whole and still share windows with them.
        same_first = (F.col("doc_id") == F.col("first.doc_id") if by_document
                      else place == F.col("first"))
        return repeated, repeated.where(F.col("mixed") & same_first)

    def with_open(rows: DataFrame) -> DataFrame:
        return docs.join(rows.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "windows")).alias("open")), "doc_id")

    runs, open_runs = settle(materialize(docs.mapInArrow(find_runs, RUNS), "runs"), "runs")
    factors = _in_suffix_order(docs, open_runs.where(F.col("n") <= GROUP_RUNS), unit, window)
    blocks, open_blocks = settle(materialize(
        with_open(open_runs.where(F.col("n") > GROUP_RUNS)).mapInArrow(find_blocks, RUNS), "blocks"), "blocks")
    windows = materialize(with_open(open_blocks).mapInArrow(find_windows, WINDOWS), "windows")
    classes = materialize(
        windows.groupBy("anchor", "content")
        .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1), "window-classes")
    matched = windows.withColumn("windows", F.lit(1)).join(classes, ["anchor", "content"])

    def shared(df: DataFrame) -> DataFrame:
        known: Column = (F.col("doc_id") > F.col("first.doc_id") if by_document
                         else F.col("copies") > 1)
        return df.where(known).select("doc_id", "start", "windows",
                                      F.col("first.doc_id").alias("first_doc"),
                                      F.col("first.start").alias("first_start"), "copies")

    if by_document:
        factors = factors.where("doc_id > first_doc")
    return shared(runs).unionByName(factors).unionByName(shared(blocks)).unionByName(shared(matched))
