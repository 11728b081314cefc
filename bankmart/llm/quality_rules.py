"""Clean web documents line by line, then reject those that lose too much text."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bankmart.llm.sequences import Fingerprints, covered, utf8, word_codes

#: Phrases of page furniture in lower case; a short line that holds one is not content.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy",
    "enable javascript", "javascript is disabled", "log in", "lorem ipsum", "privacy policy", "read more",
    "share this", "sign up", "subscribe to our", "terms of service", "terms of use",
)
FURNITURE = re.compile(rf"\b(?:{'|'.join(map(re.escape, BOILERPLATE))})\b")
#: Longest line, in characters, that counts as page furniture.
SHORT_LINE = 200
#: Sentence marks that need no space after them: Chinese and Japanese, Indic, Arabic, Armenian, Ethiopic,
#: Khmer, Burmese, Tibetan, Mongolian, Santali and Manipuri ones.
OTHER_MARKS = ("。！？｡．\u0964\u0965\u061B\u061F\u06D4\u0589\u1362\u1367\u1368\u17D4\u17D5\u104B\u0F0D\u0F0E"
               "\u1803\u1809\u1C7E\u1C7F\uABEB")
#: The end of a sentence: its mark, closing quotes and brackets, and space or the line's end.
SENTENCE_END = re.compile(rf"[.!?…:;][\"'”’»)\]]*(?=\s|\Z)|[{OTHER_MARKS}][\"'”’»)\]」』]*")
#: Thai and Lao, which are written without sentence marks.
UNMARKED = re.compile("[\u0E00-\u0EFF]")
#: Widths of wrapped text, in characters: narrower columns are lists, and longer lines aren't wrapped.
NARROWEST, WIDEST = 20, 200
SEPARATORS = re.compile(r"(?:^|\s)[|>»•·/]+(?=\s|\Z)")
SYMBOLS = re.compile(r"[#*$%&|<>{}~^=_\\]")
SYMBOL_BYTES = np.zeros(256, dtype=np.int64)
SYMBOL_BYTES[list(b"#*$%&|<>")] = 1

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def failed_rule(line: str) -> str | None:
    """The rule by which a line is not running text, or None.

    ``navigation``: separators stand between the words; ``symbols``: more than a tenth of
    its characters; ``boilerplate``: a short line with a phrase of page furniture; ``capitals``:
    five words or more without a small letter; ``punctuation``: no sentence ends in it, though
    its script has marks for that.
    """
    words = line.count(" ") + 1
    if 4 * len(SEPARATORS.findall(line)) >= words:
        return "navigation"
    if 10 * len(SYMBOLS.findall(line)) > len(line):
        return "symbols"
    if len(line) <= SHORT_LINE and FURNITURE.search(line.lower()):
        return "boilerplate"
    if words >= 5 and line.isupper():
        return "capitals"
    if not SENTENCE_END.search(line) and 2 * len(UNMARKED.findall(line)) < len(line):
        return "punctuation"
    return None


def _runs_on(lines: list[str], i: int) -> bool:
    """Whether a sentence was wrapped after line ``i``: it doesn't end there, and the next word had no room."""
    line, following = lines[i].rstrip(), lines[i + 1].rstrip()
    width = max(len(line), len(following), len(lines[i - 1].rstrip()) if i else 0)
    if not NARROWEST <= width <= WIDEST or len(line) + 1 + len(following.split(None, 1)[0]) <= width:
        return False
    return not any(end.end() == len(line) for end in SENTENCE_END.finditer(line))


def failed_rules(lines: list[str]) -> list[str | None]:
    """:func:`failed_rule` for each line of a text; None for lines without words.

    Wrapped lines are judged together on punctuation: one sentence end is enough for all of them.
    """
    rules = [failed_rule(line) if ASCII_WORDS.search(line) else None for line in lines]
    if "punctuation" not in rules:
        return rules
    text = [bool(line.strip()) and rule in (None, "punctuation") for line, rule in zip(lines, rules)]
    first = 0
    for i in range(len(lines)):
        if i + 1 < len(lines) and text[i] and text[i + 1] and _runs_on(lines, i):
            continue
        if None in rules[first:i + 1]:
            rules[first:i + 1] = [None if rule == "punctuation" else rule for rule in rules[first:i + 1]]
        first = i + 1
    return rules


def _measures(data: np.ndarray, prints: Fingerprints) -> tuple[int, int, int, int]:
    """Words, characters in words, symbols, and words in repeated eight-word windows."""
    codes, starts, ends = word_codes(data, prints)
    continuing = np.count_nonzero((data & 0xC0) == 0x80)
    repeated = 0
    if len(codes) >= 9:
        windows = prints.windows(prints.sums(codes), 8)
        ordered = np.sort(windows)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            at = np.flatnonzero(np.isin(windows, twice))
            repeated = int(covered(len(codes), at, at + 8).sum())
    return len(codes), int((ends - starts).sum()) - continuing, int(SYMBOL_BYTES[data].sum()), repeated


def clean_lines(docs: DataFrame, most_lost: float = 0.5, least_words: int = 20,
                most_repeated: int = 30) -> DataFrame:
    """Remove the lines that fail a rule; reject documents of which too little is left.

    Returns the columns of ``docs`` with ``text`` cleaned, and ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept`` (these
    replace columns of the same names). Measures are those of the text as given. A document fails
    the base rules with fewer than ``least_words`` words or more than ``most_repeated`` % of them in
    repeated eight-word windows; it is kept if it passes them and its failed lines hold at most
    the share ``most_lost`` of its words. Lines without words stay.

    NULL texts stay NULL and count, as empty ones do, as texts without words: they are rejected.
    Repeated rows are judged alike, and an empty table gives an empty result.
    """
    added = [*MEASURES, "base_failed", "kept"]
    docs = docs.drop(*added)
    names, at = docs.columns, docs.columns.index("text")
    schema = T.StructType([*docs.schema.fields, *(T.StructField(name, T.LongType()) for name in MEASURES),
                           T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])

    def judge(value, prints):
        n_words, chars, symbols, repeated = _measures(utf8(value), prints)
        text = value.as_py()
        seen, stay = set(), []
        duplicates = lost = 0
        lines = (text or "").split("\n")
        for line, rule in zip(lines, failed_rules(lines)):
            words = len(ASCII_WORDS.findall(line))
            if words and line in seen:
                duplicates += 1
            seen.add(line)
            if rule:
                lost += words
            else:
                stay.append(line)
        failed = n_words < least_words or 100 * repeated > most_repeated * n_words
        return ("\n".join(stay) if lost else text, n_words, chars, symbols, duplicates, repeated, failed,
                not failed and lost <= most_lost * n_words)

    def clean(batches):
        prints = Fingerprints()
        for batch in batches:
            rows = [judge(value, prints) for value in batch.column(at)]
            texts, *measured = list(zip(*rows)) or [()] * (len(added) + 1)
            columns = [batch.column(i) for i in range(len(names))]
            columns[at] = pa.array(texts, pa.string())
            kinds = [pa.int64()] * len(MEASURES) + [pa.bool_()] * 2
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, measured, kinds)], names=[*names, *added])

    return docs.mapInArrow(clean, schema)


ASCII_WORDS = re.compile("[^\x20\x09-\x0D]+")
