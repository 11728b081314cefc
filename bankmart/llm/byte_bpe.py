"""Encode documents with a byte-level BPE vocabulary, and decode them again."""

from __future__ import annotations

import codecs
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Unicode white space, at which the vocabulary's split pattern always splits.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or white space but for the space that belongs to a word.
PIECE = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: Pieces remembered at once, and the longest one remembered, in characters.
REMEMBERED, LONGEST = 200_000, 60


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, all other bytes in order for the
    characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def read_vocabulary(path: str | None = None) -> str:
    """The JSON text of a byte-level tokenizer; by default ``byte_bpe_50k.json`` in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Token ids of texts as little-endian 32-bit integers.

    Tokens never cross white space, so a text is encoded piece by piece and frequent pieces
    are remembered.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [PIECE.findall(text) for text in texts]
        new = list({piece for pieces in split for piece in pieces if piece not in self.known})
        found = dict(self.known) if len(self.known) + len(new) > REMEMBERED else self.known
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            for piece, tokens in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                found[piece] = np.array(tokens.ids, dtype="<u4").tobytes()
        out = [b"".join([found[piece] for piece in pieces]) for pieces in split]
        if found is not self.known:
            self.known = {}
        else:
            for piece in new:
                if len(piece) > LONGEST:
                    del self.known[piece]
        return out


def encode_documents(docs: DataFrame, vocabulary: str | None = None, offsets: bool = False,
                     check: bool = False) -> DataFrame:
    """Add ``token_ids``: the ids of ``text`` as little-endian unsigned 32-bit integers.

    ``vocabulary`` is a tokenizer file's path. The text is split by the vocabulary's pattern and
    each match encoded by itself, without special tokens. NULL and empty texts get no tokens.
    With ``offsets`` there is ``token_ends``, too: the byte of the UTF-8 text at which each token
    ends, in the same form. With ``check``, ``intact`` tells whether the ids decode to the text.
    Other columns stay; older ones of these names are replaced.
    """
    added = [T.StructField("token_ids", T.BinaryType())]
    added += [T.StructField("token_ends", T.BinaryType())] * offsets + [T.StructField("intact", T.BooleanType())] * check
    docs = docs.drop(*[field.name for field in added])
    vocabulary = read_vocabulary(vocabulary)
    at, schema = docs.columns.index("text"), T.StructType([*docs.schema.fields, *added])

    def encode(batches):
        encoder = Encoder(vocabulary)
        table = byte_table(vocabulary) if offsets or check else []
        sizes = np.array([len(token) for token in table], dtype=np.uint32)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                texts = [text or "" for text in part.column(at).to_pylist()]
                ids = encoder.encode(texts)
                columns = [*part.columns, pa.array(ids, pa.binary())]
                if offsets:
                    columns.append(pa.array([np.cumsum(sizes[np.frombuffer(one, "<u4")], dtype="<u4").tobytes()
                                             for one in ids], pa.binary()))
                if check:
                    columns.append(pa.array([_bytes(one, table) == text.encode() for one, text in zip(ids, texts)],
                                            pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(encode, schema)


def _bytes(ids: bytes, table: list[bytes]) -> bytes:
    return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()])


def decode_documents(tokens: DataFrame, vocabulary: str | None = None, pieces: bool = False) -> DataFrame:
    """Add ``decoded``: the bytes that ``token_ids`` stand for. NULL ids give NULL.

    With ``pieces`` there is ``pieces``, too: the text that each token completes. Tokens may hold
    parts of a character, which then comes with the last of them. Other columns stay; older ones of
    these names are replaced.
    """
    added = [T.StructField("decoded", T.BinaryType())]
    added += [T.StructField("pieces", T.ArrayType(T.StringType()))] * pieces
    tokens = tokens.drop(*[field.name for field in added])
    vocabulary = read_vocabulary(vocabulary)
    at, schema = tokens.columns.index("token_ids"), T.StructType([*tokens.schema.fields, *added])

    def decode(batches):
        table = byte_table(vocabulary)
        for batch in batches:
            ids = batch.column(at).to_pylist()
            columns = [*batch.columns, pa.array([None if one is None else _bytes(one, table) for one in ids], pa.binary())]
            if pieces:
                columns.append(pa.array([None if one is None else text_pieces(np.frombuffer(one, "<u4").tolist(), table)
                                         for one in ids], pa.list_(pa.string())))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return tokens.mapInArrow(decode, schema)


def byte_table(vocabulary: str) -> list[bytes]:
    """The bytes of every token id."""
    characters = byte_characters()
    tokens = json.loads(vocabulary)["model"]["vocab"]
    table = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        table[i] = bytes([characters[c] for c in token])
    return table


def text_pieces(tokens: list[int], table: list[bytes]) -> list[str]:
    """The text that each token completes; a character split over tokens comes with its last one."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    return [decoder.decode(table[i], final=n == len(tokens) - 1) for n, i in enumerate(tokens)]
