"""Find passages of benchmark items in training documents.

The documents are searched shard by shard. A shard's suffix array holds the places where its word
sequences start, in the order of those sequences; every suffix of every benchmark item is looked
up in it by binary search. Places followed by a word that no item has are left out first, since
nothing can match there.

The items go to the tasks with the function that searches, so their size is bounded. A larger benchmark is searched in
several passes over the documents, each with a block of items.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from bankmart.llm.sequences import BYTE_CODES, LOWER, Fingerprints, covered
from bankmart.session import materialize

#: Bytes of words: ASCII letters and digits, and every byte of other characters.
WORD_BYTE = np.arange(256) >= 128
WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True

#: Bytes of benchmark text that are searched for in one pass.
BLOCK_BYTES = 4 << 20
#: Bytes of documents that share a suffix array; a longer document has one of its own.
SHARD_BYTES = 8 << 20
#: Bytes whose words are numbered at once.
SLICE_BYTES = 2 << 20

MATCH = (T.StructType().add("start", T.IntegerType()).add("words", T.IntegerType())
         .add("item_id", T.StringType()).add("item_start", T.IntegerType()))
RESULTS = (T.StructType().add("n_words", T.LongType()).add("n_hit", T.LongType())
           .add("items", T.ArrayType(T.StringType())).add("matches", T.ArrayType(MATCH)))


def _words(data: np.ndarray, text_starts: np.ndarray, prints: Fingerprints) -> tuple[np.ndarray, np.ndarray]:
    """A code for each word of joined texts, and the byte at which it starts."""
    inside = WORD_BYTE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    bounds = text_starts[text_starts < len(data)]
    first[bounds] = inside[bounds]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    codes, done = [], 0
    while done < len(starts):
        upto = max(done + 1, np.searchsorted(ends, starts[done] + SLICE_BYTES))
        base, end = starts[done], ends[upto - 1]
        sums = prints.sums(BYTE_CODES[LOWER[data[base:end]]])
        codes.append(prints.stretch(sums, starts[done:upto] - base, ends[done:upto] - base))
        done = upto
    return np.concatenate(codes) if codes else np.zeros(0, np.uint64), starts


class Items:
    """The words of benchmark items, numbered from 1, and their distinct windows.

    A window is ``window`` words in a row; a shorter item is one window. ``low`` and ``high`` hold
    each window's words packed into a few numbers; past a short window they are free, so ``low``
    has the lowest word there and ``high`` the highest.
    """

    def __init__(self, ids: list[str | None], texts: list[str], window: int):
        self.ids, self.window = np.array(ids, dtype=object), window
        codes, self.item, self.first, n_words = _numbered(pa.array(texts, pa.large_string()), Fingerprints())
        self.vocabulary, numbers = np.unique(codes, return_inverse=True)
        self.bits = int(len(self.vocabulary) + 1).bit_length()
        self.packed = min(window, 62 // self.bits)
        self.size = np.minimum(n_words, window)

        at = np.arange(len(codes))
        at = at[at - self.first[self.item] + self.size[self.item] <= n_words[self.item]]
        length, numbers = self.size[self.item[at]], np.append(numbers + 1, np.zeros(window, np.int64))
        _, first, of = np.unique(np.column_stack([self.pack(numbers, at, length), length]), axis=0,
                                 return_index=True, return_inverse=True)
        self.length = length[first]
        self.low = self.pack(numbers, at[first], self.length)
        self.high = self.pack(numbers, at[first], self.length, (1 << self.bits) - 1)
        # All places of a window in the items, one window after the other.
        self.places = at[np.argsort(of.ravel(), kind="stable")]
        self.ends = np.cumsum(np.bincount(of.ravel(), minlength=len(first)))

    def pack(self, numbers: np.ndarray, at: np.ndarray, length=None, free: int = 0) -> np.ndarray:
        """The words that follow each place, several side by side in one number; their order stays."""
        columns = []
        for begin in range(0, self.window, self.packed):
            column = np.zeros(len(at), np.int64)
            for k in range(begin, min(begin + self.packed, self.window)):
                word = numbers[at + k]
                column = (column << self.bits) | (word if length is None else np.where(k < length, word, free))
            columns.append(column)
        return np.column_stack(columns)


def _numbered(texts: pa.Array, prints: Fingerprints) -> tuple[np.ndarray, ...]:
    """Codes of the words of all texts, the text of each word, and each text's first word and word count."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    codes, at = _words(data, offsets[:-1] - offsets[0], prints)
    text = np.searchsorted(offsets[1:] - offsets[0], at, side="right")
    counts = np.bincount(text, minlength=len(texts))
    return codes, text, np.cumsum(counts) - counts, counts


def _suffix_array(numbers: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of the words that follow them, and these words, packed."""
    # A match needs as many known words in a row as the shortest window has.
    place = np.arange(len(numbers))
    unknown = np.flatnonzero(numbers == 0)
    at = np.flatnonzero(unknown[np.searchsorted(unknown, place)] - place >= items.length.min())
    packed = items.pack(np.append(numbers, np.zeros(items.window, np.int64)), at)
    order = np.lexsort(packed.T[::-1])
    return at[order], packed[order]


def _bisect(column: np.ndarray, low: np.ndarray, high: np.ndarray, values: np.ndarray, after: bool) -> np.ndarray:
    """Where each value belongs in its own sorted stretch of a column, before or after equal ones."""
    low, high = low.copy(), high.copy()
    while len(left := np.flatnonzero(low < high)):
        middle = (low[left] + high[left]) // 2
        less = column[middle] <= values[left] if after else column[middle] < values[left]
        low[left[less]] = middle[less] + 1
        high[left[~less]] = middle[~less]
    return low


def _spread(ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places of stretches given by their ends and lengths."""
    return np.repeat(ends - np.cumsum(counts), counts) + np.arange(counts.sum())


def _occurrences(numbers: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Places in a shard where the items' windows stand, in order, and the window at each."""
    places, packed = _suffix_array(numbers, items)
    found = np.arange(len(items.length))
    low, high = np.zeros(len(found), np.int64), np.full(len(found), len(places), np.int64)
    for c in range(packed.shape[1]):
        more = items.length[found] > c * items.packed
        begin = np.where(more, _bisect(packed[:, c], low, high, items.low[found, c], False), low)
        high = np.where(more, _bisect(packed[:, c], low, high, items.high[found, c], True), high)
        some = begin < high
        found, low, high = found[some], begin[some], high[some]
    at, windows = places[_spread(high, high - low)], np.repeat(found, high - low)
    order = np.argsort(at, kind="stable")
    return at[order], windows[order]


def _matches(at: np.ndarray, windows: np.ndarray, items: Items) -> list[dict]:
    """The longest verbatim matches of one document, from the windows found at its words."""
    counts = items.ends[windows] - np.append(0, items.ends)[windows]
    at, there = np.repeat(at, counts), items.places[_spread(items.ends[windows], counts)]
    # Neighbouring windows that are neighbours in the item, too, belong to one match.
    item = items.item[there]
    order = np.lexsort((at, there - at, item))
    at, there, item = at[order], there[order], item[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(there) != 1) | (np.diff(item) != 0)
    first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True))
    item = item[first]
    return [{"start": start, "words": words, "item_id": item_id, "item_start": item_start}
            for start, words, item_id, item_start in zip(
                at[first].tolist(), (at[last] - at[first] + items.size[item]).tolist(), items.ids[item].tolist(),
                (there[first] - items.first[item]).tolist())]


def _shards(texts: pa.Array):
    """Begin and end of neighbouring texts that have about ``SHARD_BYTES`` together."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy())
    begin = 0
    while begin < len(texts):
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + SHARD_BYTES)))
        yield begin, end
        begin = end


def _search(texts: pa.Array, items: Items, prints: Fingerprints) -> tuple[list[int], dict[int, list[dict]]]:
    """Word counts of all texts, and the matches of those that have any."""
    n_words, found = [], {}
    for begin, end in _shards(texts):
        codes, text, first, counts = _numbered(texts.slice(begin, end - begin), prints)
        n_words += counts.tolist()
        if not len(items.length):
            continue
        number = np.minimum(np.searchsorted(items.vocabulary, codes), len(items.vocabulary) - 1)
        # An unknown word, 0, ends every text.
        numbers = np.zeros(len(codes) + len(counts), np.int64)
        numbers[np.arange(len(codes)) + text] = np.where(items.vocabulary[number] == codes, number + 1, 0)
        at, windows = _occurrences(numbers, items)
        starts = first + np.arange(len(first))
        cuts = np.searchsorted(at, np.append(starts, len(numbers)))
        for t in np.flatnonzero(np.diff(cuts)):
            mine = slice(cuts[t], cuts[t + 1])
            found[begin + int(t)] = _matches(at[mine] - starts[t], windows[mine], items)
    return n_words, found


def _searched(docs: DataFrame, items: Items) -> DataFrame:
    """Documents with the matches of one block of items added to those they have."""
    again = "matches" in docs.columns
    schema = docs.schema if again else T.StructType([*docs.schema, *RESULTS])
    arrow = to_arrow_schema(schema)

    def search(batches):
        prints = Fingerprints()
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            n_words, found = _search(texts, items, prints)
            matches = batch.column("matches").to_pylist() if again else [[] for _ in n_words]
            n_hit, ids = [0] * len(n_words), [[] for _ in n_words]
            for row, new in found.items():
                matches[row] += new
            for row, some in enumerate(matches):
                if some:
                    start, words = (np.array([m[key] for m in some]) for key in ("start", "words"))
                    n_hit[row] = int(covered(n_words[row], start, start + words).sum())
                    ids[row] = sorted({m["item_id"] for m in some if m["item_id"] is not None})
            columns = batch.columns[:-len(RESULTS)] if again else batch.columns
            results = [pa.array(values, field.type) for values, field in
                       zip((n_words, n_hit, ids, matches), list(arrow)[-len(RESULTS):])]
            yield pa.RecordBatch.from_arrays([*columns, *results], schema=arrow)

    return docs.mapInArrow(search, schema)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where documents hold ``window`` words in a row of a benchmark item.

    ``docs`` has ``text``, ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and
    digits; the case of A-Z is ignored. An item with fewer words must occur as a whole; one without
    words, or NULL, never does. Returns all documents with their columns and ``n_words``; ``n_hit``,
    the words inside matches; ``items``, the ids found, as sorted text without NULL; and
    ``matches``: the longest stretch of words from ``start`` on that an item has, too, from its word
    ``item_start`` on. Columns of these names are replaced. Repeated rows are searched like others.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text != ''")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    if blocks > 1:
        items = materialize(items.withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks))), "items")
    docs = docs.drop(*RESULTS.fieldNames())
    for block in range(blocks):
        rows = (items.where(F.col("block") == block) if blocks > 1 else items).collect()
        docs = _searched(docs, Items([r.item_id for r in rows], [r.text for r in rows], window))
        if block < blocks - 1:
            docs = materialize(docs, "searched")
    return docs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents, with their own columns, that hold no ``window`` words in a row of an item."""
    clean = find_benchmark_text(docs.withColumn("_own", F.struct("*")), benchmark, window).where("n_hit = 0")
    return clean.select("_own.*")
