"""Quality, licence, mixing, sharding, search and tokenizer operators on small made-up rows."""

import base64
import math
import os
import random
import re
import struct
import textwrap
from collections import Counter

import numpy as np
import pytest
import tiktoken

from bankmart.llm.byte_bpe import byte_table, decode_documents, encode_documents, read_vocabulary, text_pieces
from bankmart.llm.license_scan import find_licenses, full_text
from bankmart.llm.maxscore import nearest_vectors
from bankmart.llm.mixing import mix_sources, plan_mix
from bankmart.llm.quality_neighbours import fit, score_documents, term_counts
from bankmart.llm.quality_rules import clean_lines, failed_rule
from bankmart.llm.sequences import Fingerprints
from bankmart.llm.sharding import assign_shards
from bankmart.llm.substring_dedup import remove_repeated_passages

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_tokens_equal_those_of_the_rank_file(spark):
    alphabet = list("ab 'sS\n\t\r\x0b\x1c\x85\xa0 　​1²½é́漢🎉<|endoftext|>_-.,")
    rng = random.Random(3)
    texts = [None, "", "x" * 5000, "<|endoftext|>"] + ["".join(rng.choices(alphabet, k=30)) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "decoded long, text string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in decode_documents(encode_documents(docs)).collect():
        ids = reference.encode_ordinary(row.text or "")
        assert row.token_ids == struct.pack(f"<{len(ids)}I", *ids)
        assert row.decoded == (row.text or "").encode()
    pieces = text_pieces(reference.encode_ordinary("a🎉漢"), byte_table(read_vocabulary()))
    assert "".join(pieces) == "a🎉漢" and "" in pieces


def test_shards_are_even_and_slots_gapless(spark):
    docs = spark.range(1003).selectExpr("IF(id < 3, NULL, id) AS doc_id", "'clash' AS shard")
    rows = assign_shards(docs, shards=7).collect()
    counts = Counter(row.shard for row in rows)
    assert len(rows) == 1003 and max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(7) for i in range(counts[s])]
    assert assign_shards(docs.limit(0)).count() == 0


def test_slack_limits_movement(spark):
    docs = spark.range(5000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.shard for r in assign_shards(docs, n, slack=0.25).collect()} for n in (10, 11))
    assert max(Counter(after.values()).values()) <= math.ceil(1.25 * 5000 / 11)
    assert sum(before[i] != after[i] for i in before) < 0.35 * 5000


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i % 7), None if i % 10 == 0 else "ab"[i % 2], "clash") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3000, None, "a", None), (3001, "", "empty", None)],
                                 "doc_id long, text string, source string, target string")
    plan = plan_mix(docs).collect()
    total = sum(r.size for r in plan)
    for source in ("a", "b", None):
        mine = [r for r in plan if r.source == source]
        taken = sum(r.size * r.repeats for r in mine)
        assert abs(taken - mine[0].target) < 0.01 * total and mine[0].target <= 3 * mine[0].source_size
    assert abs(sum({r.source: r.target for r in plan}.values()) - total) < 1e-6 * total
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.repeats for r in plan)
    assert plan_mix(docs.limit(0)).count() == 0


def test_line_rules(spark):
    good = "This line is fine and ends well. " * 4
    assert failed_rule(good) is None
    assert [failed_rule(x) for x in ("Home | News | About", "a### b$$$ c%%%", "Read more about cookies.",
                                     "BUY THIS NOW OR ELSE.", "no end here")] == [
        "navigation", "symbols", "boilerplate", "capitals", "punctuation"]
    long = "\n".join(f"Sentence {i} tells something new about subject {i * 7}." for i in range(30))
    texts = [None, "", "too short.", long + "\nHome | News | About", "\n".join(["A | B | C | D"] * 9) + long[:60]]
    rows = clean_lines(spark.createDataFrame(list(enumerate(texts)), "n_words long, text string")).collect()
    assert {r.text: r.kept for r in rows}[long] is True
    assert sum(r.kept for r in rows) == 1
    assert clean_lines(spark.createDataFrame([], "text string")).count() == 0


def test_wrapped_prose_and_other_scripts_stay(spark):
    rng = random.Random(4)
    prose = " ".join(" ".join("".join(rng.choices("etaoinshr", k=rng.randrange(2, 8))) for _ in range(25)) + "."
                     for _ in range(9))
    hindi = "\n".join(f"वाक्य {i} में विषय {i * 7} के बारे में {i + 50} नई बातें लिखी हैं।" for i in range(9))
    thai = "\n".join(f"ประโยคที่ {i} บอกเรื่องใหม่ เกี่ยวกับหัวข้อที่ {i * 7}" for i in range(9))
    texts = [textwrap.fill(prose, 40), textwrap.fill(prose, 72), hindi, thai, prose + "\nShe writes a blog in French."]
    menu = "\nLatest news\nAbout us"
    rows = clean_lines(spark.createDataFrame([(text + (menu if text != thai else ""),) for text in texts], "text string"))
    assert [(r.text, r.kept) for r in rows.collect()] == [(text, True) for text in texts]
    assert failed_rule("Log in to read on.") == "boilerplate"


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(5)
    def text(good):
        found = ["".join(rng.choices("etaoinshr", k=rng.randrange(2, 8))) for _ in range(80)]
        return " ".join(found) + "." if good else "### ".join(found)
    docs = spark.createDataFrame([(i, text(i % 3 > 0), "x") for i in range(600)] + [(600, None, "x"), (601, "", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.range(300).selectExpr("id AS doc_id", "INT(id % 3 > 0) AS label")
    rows = {r.doc_id: r.score for r in score_documents(docs, fit(docs, labels)).collect()}
    assert rows[600] == rows[601] == 0
    assert sum((rows[i] >= 0.5) == (i % 3 > 0) for i in range(300, 600)) >= 295


def test_long_labelled_texts_keep_their_counts(spark):
    texts = ["a" * 70_000 + "1, B. " * 300, "### x " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit(docs, docs.selectExpr("doc_id", "INT(doc_id = 0) AS label"))
    counts = term_counts(np.frombuffer(texts[0].encode(), np.uint8), Fingerprints())
    vector = model.weigh(counts[None]) @ model.latent
    known = model.known[:, model.labels == 1][:, 0]
    assert counts.max() > 65_536 and abs(vector[0] @ known / np.linalg.norm(vector) - 1) < 1e-5


def test_license_lines(spark):
    text = "Words.\n\n released under the MIT license \n...\nReleased under\nLicensed under CC BY-NC 4.0."
    rows = find_licenses(spark.createDataFrame([(1, text), (2, None), (3, ""), (None, text)],
                                               "doc_id long, text string")).collect()
    assert sorted((r.line, r.license, r.score) for r in rows if r.doc_id == 1) == [
        (3, "MIT", 1.0), (6, "CC-BY-NC-4.0", 1.0)]
    assert len(rows) == 4


def test_licenses_across_lines_and_inside_them(spark):
    wrapped = "\n".join(textwrap.wrap("Copyright 2020 Jane Doe. " + full_text("BSD-3-Clause"), 50))
    # Made-up notices.
    texts = ["Title\n\n" + full_text("MIT"), wrapped, "Copyright 2020 Jane Doe. Released under the MIT License.",
             "Released under the MIT License. " * 2, "word " * 40 + "Licensed under\nCC BY 4.0. " + "word " * 40,
             full_text("BSD-2-Clause"), "Released under new terms."]
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.license, r.score) for r in rows) == [
        (0, 3, "MIT", 1.0), (1, 1, "BSD-3-Clause", 1.0), (2, 1, "MIT", 1.0), (3, 1, "MIT", 1.0), (3, 1, "MIT", 1.0),
        (4, 1, "CC-BY-4.0", 1.0), (5, 1, "BSD-2-Clause", 1.0)]


def test_search_equals_brute_force(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(12)]) for i in range(6000)]
    rows[50] = (50, rows[0][1])
    odd = [(9001, None), (9002, [None] * 12), (9003, [math.nan] * 12), (9004, [1.0, 2.0]), (None, [1.0] * 12)]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 1000 = 0"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    for query in range(0, 6000, 1000):
        want = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert got[query] == want[:5]
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


@pytest.mark.parametrize("operator", [encode_documents, find_licenses])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_callers_columns_stay(spark):
    docs = spark.range(60).selectExpr(
        "id AS doc_id", "repeat(concat('word ', id % 3, ' '), 30) AS text", "'s' AS source",
        *[f"concat('{name}', id) AS {name}" for name in ("base", "ring_arc", "rate", "identity", "series", "ranges", "others")])
    own = docs.drop("text").columns
    want = sorted(map(tuple, docs.select(own).collect()))
    for operator in (assign_shards, plan_mix, remove_repeated_passages):
        assert sorted(map(tuple, operator(docs).select(own).collect())) == want
    assert set(map(tuple, mix_sources(docs).select(own).collect())) <= set(want)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert [r.score for r in score_documents(docs, fit(docs, labels)).collect()] == [0, 0]
    assert score_documents(docs.limit(0), fit(docs.limit(0), labels)).count() == 0


def test_offsets_and_pieces_of_tokens(spark):
    texts = ["", "Plain words.", "a🎉漢 é", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = encode_documents(docs, offsets=True, check=True)
    for row in decode_documents(encoded, pieces=True).collect():
        data, ends = (row.text or "").encode(), [int.from_bytes(row.token_ends[i:i + 4], "little")
                                                 for i in range(0, len(row.token_ends), 4)]
        assert row.intact and bytes(row.decoded) == data
        assert len(ends) == len(row.token_ids) // 4 == len(row.pieces) and ends[-1:] == [len(data)][:len(ends)]
        assert "".join(row.pieces) == (row.text or "")


def test_quality_measures_equal_brute_force(spark):
    rng = random.Random(12)
    parts = ["a", "bc", "é漢", "#tag", "<b>", "100%", " x", " ", "  ", "\t", "\n", "\n", "\x1c"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(200))) for _ in range(150)]
    texts += [text + "\n" + text for text in texts[:50]]
    for row in clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        text = texts[row.doc_id]
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
        lines = Counter(line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            sum(lines.values()) - len(lines), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
