"""Remove byte strings that occur more than once, by longest previous factors.

The longest previous factor of a position is the longest string from there on that also
starts earlier. In the order of all suffixes it is found next to the position: at the
closest suffix before or after it that starts earlier. Only factors of at least ``min_bytes``
bytes matter here. Suffixes that agree for so long are ordered by position, so the closest
earlier one comes directly before. Positions in a row whose earliest
occurrences are in a row, too, form one factor, whose length follows from their number.

Suffixes are put in order in groups that share a short string, so that each group fits into memory;
:mod:`bankmart.llm.repeats` tells how, and what is done with groups that don't fit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankmart.llm.repeats import shared_windows
from bankmart.llm.sequences import covered, utf8


def previous_factors(docs: DataFrame, min_bytes: int = 400, gram_bytes: int = 40) -> DataFrame:
    """Strings of at least ``min_bytes`` bytes that occur at least twice.

    Columns as in :func:`bankmart.llm.repeats.shared_windows`: where each string starts and
    where it occurs first.
    """
    return shared_windows(docs, "byte", min_bytes, gram_bytes, by_document=False)


def remove_repeated_strings(docs: DataFrame, min_bytes: int = 400, keep_first: bool = True) -> DataFrame:
    """Remove every byte inside a ``min_bytes``-byte string that occurs elsewhere.

    ``docs`` needs ``doc_id`` (long, one text each) and ``text``, taken as UTF-8. With
    ``keep_first`` the occurrence that comes first by (``doc_id``, offset) stays;
    without it all of them go. Strings are judged on the texts as given and never cross
    documents; occurrences in one document count, overlapping ones too. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed ranges) and
    ``kept`` (the remaining bytes, which may split a character).

    NULL texts count as empty. Rows without ``doc_id`` match nothing. An empty table gives
    an empty result.
    """
    docs = docs.select("doc_id", "text")
    found = previous_factors(docs, min_bytes)
    if keep_first:
        found = found.where(F.struct("doc_id", "start")
                            > F.struct(F.col("first_doc").alias("doc_id"), F.col("first_start").alias("start")))
    found = (found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("ranges"))
             .withColumnRenamed("doc_id", "found_in"))
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(name, T.LongType()) for name in
                           ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])

    def clean(batches):
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                data = utf8(text)
                removed = spans = 0
                kept = data
                if ranges.is_valid:
                    first = ranges.values.field(0).to_numpy()
                    drop = covered(len(data), first, first + ranges.values.field(1).to_numpy() - 1 + min_bytes)
                    removed = int(drop.sum())
                    spans = int(np.count_nonzero(drop[1:] & ~drop[:-1]) + drop[:1].sum())
                    kept = data[~drop]
                rows.append((len(data), removed, spans, kept.tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, pa.int64()) for column in columns[:3]),
                 pa.array(columns[3], pa.binary())], names=schema.names)

    return (docs.join(found, docs["doc_id"] == found["found_in"], "left")
            .select(docs["doc_id"], "text", "ranges").mapInArrow(clean, schema))
