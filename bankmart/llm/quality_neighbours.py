"""Score the quality of documents by their nearest labelled neighbours."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankmart.llm.sequences import Fingerprints, covered, utf8, word_codes

#: Terms are hashed to so many columns; documents are compared in so many latent dimensions.
COLUMNS, DIMENSIONS = 2048, 64
#: Kinds of bytes: small letters (and those of other scripts) 0, capitals 1, digits 2, space 3,
#: line feeds 4, and each punctuation mark by itself.
KINDS = np.zeros(256, dtype=np.int64)
KINDS[65:91], KINDS[48:58], KINDS[[9, 11, 12, 13, 32]], KINDS[10] = 1, 2, 3, 4
_marks = [byte for byte in range(33, 127) if not chr(byte).isalnum()]
KINDS[_marks] = np.arange(5, 5 + len(_marks))
#: The last columns count repeated words, in ten steps of their share.
REPEATS = 10


def term_counts(data: np.ndarray, prints: Fingerprints) -> np.ndarray:
    """How often each hashed term occurs: four neighbouring kinds of bytes, and repetition."""
    counts = np.zeros(COLUMNS, dtype=np.float32)
    if len(data) == 0:
        return counts
    kinds = np.concatenate(([4], KINDS[data], [4, 4]))
    grams = ((kinds[:-3] * 64 + kinds[1:-2]) * 64 + kinds[2:-1]) * 64 + kinds[3:]
    hashed = (grams * 0x9E3779B1 & 0xFFFFFFFF) * (COLUMNS - REPEATS) >> 32
    counts += np.bincount(hashed, minlength=COLUMNS)
    codes = word_codes(data, prints)[0]
    if len(codes) > 1:
        repeated = np.append(codes[1:] == codes[:-1], False)
        if len(codes) > 8:
            windows = prints.windows(prints.sums(codes), 8)
            ordered = np.sort(windows)
            twice = ordered[1:][ordered[1:] == ordered[:-1]]
            if len(twice):
                at = np.flatnonzero(np.isin(windows, twice))
                repeated |= covered(len(codes), at, at + 8)
        share = repeated.mean()
        if share > 0.05:
            counts[-1 - int(share * (REPEATS - 1)):] = len(data)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class Neighbours:
    """Latent-semantic vectors of labelled documents, and their votes on others."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, weights: np.ndarray, k: int):
        self.weights, self.k = weights.astype(np.float32), k
        terms = self.weigh(counts)
        # The leading eigenvectors of the terms' products are the right singular vectors.
        _, vectors = np.linalg.eigh((terms.T @ terms).astype(np.float64))
        self.latent = vectors[:, ::-1][:, :DIMENSIONS].astype(np.float32)
        self.known = np.ascontiguousarray(_unit(terms @ self.latent).T)
        self.labels = labels.astype(np.float32)

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.weights)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest ``k``; 0 without terms."""
        if not len(self.labels):
            return np.zeros(len(counts))
        near = np.maximum(_unit(self.weigh(counts) @ self.latent) @ self.known, 0)
        k = min(self.k, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.take_along_axis(near, best, axis=1) ** 8
        return (votes * self.labels[best]).sum(axis=1) / np.maximum(votes.sum(axis=1), 1e-12)


def _counts(texts, prints: Fingerprints) -> np.ndarray:
    return np.array([term_counts(utf8(text), prints) for text in texts], dtype=np.float32).reshape(-1, COLUMNS)


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = 4000, k: int = 15) -> Neighbours:
    """Learn from labelled documents.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``label`` (0 or 1; rows with
    others are ignored). How many documents hold a term is counted over all of ``docs``. At most
    ``most_labelled`` labelled documents are used, chosen by a hash of their id. Without any, all documents score 0.
    """
    def frequencies(batches):
        prints, total, rows = Fingerprints(), np.zeros(COLUMNS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                total += term_counts(utf8(text), prints) > 0
                rows += 1
        yield pa.RecordBatch.from_pydict({"term": pa.array(range(COLUMNS + 1), pa.int32()),
                                          "n": pa.array([*total.tolist(), rows], pa.int64())})

    found = (docs.select("text").mapInArrow(frequencies, "term int, n long")
             .groupBy("term").agg(F.sum("n").alias("n")).collect())
    held = np.ones(COLUMNS + 1)
    for row in found:
        held[row["term"]] = row["n"] + 1
    chosen = (labels.where(F.col("label").isin(0, 1)).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))

    def describe(batches):
        prints = Fingerprints()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row.tobytes() for row in _counts(batch.column(1), prints)], pa.binary())], names=["label", "counts"])

    # The chosen rows are bounded in number, whatever the size of the table.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("label").cast("int"), "text").mapInArrow(describe, "label int, counts binary").collect())
    counts = np.array([np.frombuffer(row["counts"], np.float32) for row in rows], np.float32).reshape(-1, COLUMNS)
    return Neighbours(counts, np.array([row["label"] for row in rows]), np.log(held[-1] / held[:-1]) + 0.1, k)


def score_documents(docs: DataFrame, model: Neighbours) -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for documents like those labelled 1.

    Only ``text`` is looked at. NULL and empty texts are like nothing and score 0. An older
    ``score`` column is replaced; repeated rows score alike.
    """
    docs = docs.drop("score")
    at, names = docs.columns.index("text"), [*docs.columns, "score"]

    def score(batches):
        prints = Fingerprints()
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                scores = model.score(_counts(part.column(at), prints)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.clip(scores, 0, 1))],
                                                 names=names)

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
