"""Remove passages that earlier documents already contain.

A suffix tree of the corpus, built only where it matters. The suffixes that start a
window of ``min_words`` words are partitioned by a short word sequence of the window.
A partition that fits into memory is a subtree, held as its suffixes in order: suffixes that agree
for at least ``min_words`` words are neighbours and make up a deep internal node, and nodes of
neighbouring windows join into maximal repeats. Larger partitions are split by longer sequences, up to
the window's full length. A group that is left at that depth is a single node, of which only the
number of suffixes and the earliest one are kept, so no group ever has to fit into memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankmart.llm.repeats import shared_windows
from bankmart.llm.sequences import covered, utf8, word_bounds


def remove_repeated_passages(docs: DataFrame, min_words: int = 50, prefix_words: int = 12) -> DataFrame:
    """Remove every word inside a ``min_words``-word sequence of an earlier document.

    ``docs`` needs ``doc_id`` (long, one text each) and ``text``; words are separated by
    ASCII white space, and "earlier" means a smaller ``doc_id``. All sequences are judged
    on the texts as given. Returns the columns of ``docs`` and ``n_words`` and
    ``n_removed`` (these replace columns of the same names). A text that loses words
    becomes its remaining words joined by one space; other texts stay as they are.

    NULL and empty texts have no words. Rows without ``doc_id`` are returned unchanged
    and match nothing. Identical repeated rows have the same id, so they don't
    count as earlier than each other. An empty table gives an empty result.
    """
    docs = docs.drop("n_words", "n_removed")
    unused = max(docs.columns, key=len) + "_"  # a name that no column has
    found = (shared_windows(docs, "word", min_words, prefix_words, by_document=True)
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("ranges"))
             .withColumnsRenamed({"doc_id": "found_in", "ranges": unused}))
    names, at = docs.columns, docs.columns.index("text")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])

    def clean(batches):
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, ranges in zip(batch.column(at), batch.column(len(names))):
                data = utf8(text)
                starts, ends = word_bounds(data)
                gone = 0
                if ranges.is_valid:
                    first = ranges.values.field(0).to_numpy()
                    last = first + ranges.values.field(1).to_numpy() - 1 + min_words
                    drop = covered(len(starts), first, last)
                    gone = int(drop.sum())
                if gone:
                    raw = data.tobytes()
                    text = b" ".join(raw[s:e] for s, e in zip(starts[~drop], ends[~drop])).decode()
                else:
                    text = text.as_py()
                texts.append(text)
                totals.append(len(starts))
                removed.append(gone)
            columns = [batch.column(i) for i in range(len(names))]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.array(totals, np.int64)), pa.array(np.array(removed, np.int64))],
                names=[*names, "n_words", "n_removed"])

    joined = docs.join(found, docs["doc_id"] == found["found_in"], "left").select(
        *(docs[name] for name in names), unused)
    return joined.mapInArrow(clean, schema)
