"""Every stage of the corpus pipeline on small made-up documents."""

import random
import struct

import pytest

from bankmart.llm.byte_bpe import byte_table, read_vocabulary, text_pieces
from corpus_pipeline import STAGES, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, sentences):
    """Made-up sentences of ordinary shape; different seeds share no run of five words."""
    rng = random.Random(seed)
    words = ["the", "of", "and", "to", "a", "in", "that"] + [
        "".join(rng.choices("bcdfglmnprst", k=1) + rng.choices("aeiou", k=1) + rng.choices("lmnrst", k=3))
        for _ in range(300)]
    return " ".join(" ".join(rng.choices(words, k=11)).capitalize() + "." for _ in range(sentences))


def table(spark, texts, sources=("web",)):
    return spark.createDataFrame(
        [(i, text, "en", sources[i % len(sources)], len(text or "")) for i, text in enumerate(texts)], COLUMNS)


def stage(name):
    return dict(STAGES)[name]


def by_id(docs):
    return {row.doc_id: row for row in docs.collect()}


def test_poor_documents_go_and_good_ones_stay(spark):
    docs = table(spark, [prose(1, 20), "Home | About | Log in", None, "", prose(2, 30) + "\nShare this page | Log in"])
    kept = stage("quality rules")(spark, docs, "")
    assert kept.columns == docs.columns
    kept = by_id(kept)
    assert set(kept) == {0, 4} and kept[0].text == prose(1, 20)
    assert kept[4].text.strip() == prose(2, 30)
    assert all(row.n_chars == len(row.text) for row in kept.values())


def test_one_of_each_group_stays(spark):
    text = prose(3, 40)
    docs = table(spark, [text, prose(4, 40), text, text + " One more.", None, None])
    kept = stage("near duplicates")(spark, docs, "")
    assert kept.columns == docs.columns and set(by_id(kept)) == {0, 1, 4, 5}


def test_later_copies_of_passages_go(spark):
    passage = prose(5, 8)
    docs = table(spark, [f"{prose(6, 3)} {passage}", f"{prose(7, 3)} {passage} {prose(8, 3)}", None])
    kept = stage("repeated passages")(spark, docs, "")
    assert kept.columns == docs.columns
    kept = by_id(kept)
    assert kept[0].text == f"{prose(6, 3)} {passage}"
    assert kept[1].text == f"{prose(7, 3)} {prose(8, 3)}" and kept[1].n_chars == len(kept[1].text)
    assert kept[2].text is None


def test_sources_move_towards_their_weights(spark):
    docs = table(spark, [prose(i, 5) for i in range(200)], ("books", "forum", "news", "web"))
    mixed = stage("source mix")(spark, docs, "")
    assert mixed.columns == docs.columns
    counts = {row.source: row["count"] for row in mixed.groupBy("source").count().collect()}
    # Weights 5, 2, 1 and 5 again, of 200 documents of equal length.
    expected = {"books": 77, "forum": 31, "news": 15, "web": 77}
    assert all(abs(counts[name] - n) <= 2 for name, n in expected.items()), counts


def test_tokens_give_the_text_again(spark):
    texts = [prose(9, 3), "漢字 🎉", "", None]
    rows = by_id(stage("tokens")(spark, table(spark, texts), ""))
    table_of_bytes = byte_table(read_vocabulary())
    for i, text in enumerate(texts):
        ids = struct.unpack(f"<{rows[i].n_tokens}I", rows[i].token_ids)
        assert "".join(text_pieces(list(ids), table_of_bytes)) == (text or "") and rows[i].intact


@pytest.mark.parametrize("name", [name for name, _ in STAGES])
def test_empty_table(spark, name):
    assert stage(name)(spark, table(spark, ["x"]).limit(0), "").count() == 0


def test_stages_work_in_a_row(spark, scratch):
    text = prose(10, 30)
    table(spark, [text, text, "Menu | Log in", prose(11, 30), None]).write.parquet(f"{scratch}/documents.parquet")
    rows = run(spark, scratch).collect()
    assert {row.doc_id for row in rows} <= {0, 3} and all(row.intact for row in rows)
