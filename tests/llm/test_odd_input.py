"""Inputs that once broke an operator: endless hosts, no labels, short items, ids called "id" (all made up)."""

from __future__ import annotations

import pytest

from jobledger.llm import contamination, licenses, ngram_join, packing, pseudonyms, toxicity, url_rules, vector_links


def docs(spark, texts, id_col="doc_id"):
    return spark.createDataFrame(list(enumerate(texts)), f"{id_col} bigint, text string")


def test_host_with_very_many_labels(spark):
    text = "write to a@b" + ".cc" * 40_000 + " or jörg@mail.example now"
    found = pseudonyms.pseudonymize(docs(spark, [text, "release v1.2.3.4"]), "key").orderBy("doc_id").collect()
    assert "jö" not in found[0].text and found[0].text.endswith(" now") and found[0].text.startswith("write to ")
    assert found[1].text == "release v1.2.3.4"


def test_toxicity_without_any_labelled_text(spark):
    texts = docs(spark, ["some words", None, ""])
    labels = spark.createDataFrame([(9, 1), (0, None)], "doc_id bigint, toxic int")
    model = toxicity.train(texts, labels)
    assert [r.score for r in toxicity.score_toxicity(texts, model).collect()] == [0.5] * 3
    assert toxicity.score_toxicity(texts.limit(0), model).isEmpty()


def test_toxicity_keeps_to_its_room_for_features(spark):
    texts = docs(spark, ["bad " + str(i) if i % 2 else "good " + str(i) for i in range(200)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, toxic int")
    scores = {}
    for room in (0, 1 << 20):
        model = toxicity.train(texts, labels, toxicity.Training(features=room, l1=0.5))
        scores[room] = model.score("bad") - model.score("good")
    assert scores[0] == 0 and scores[1 << 20] > 0.2


def test_ids_called_id(spark):
    text = "one two three four five six seven eight nine ten"
    near = ngram_join.near_duplicates(docs(spark, [text, text, "other"], "id"), id_col="id").orderBy("id").collect()
    assert [tuple(r) for r in near] == [(0, 0, 1, True), (1, 0, 1, False), (2, 2, 0, True)]
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [-2.0, 1.0])], "id bigint, embedding array<double>")
    linked = vector_links.near_vectors(vectors, id_col="id").orderBy("id").collect()
    assert [tuple(r) for r in linked] == [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]
    pieces = spark.createDataFrame([(1, 5, 7), (2, 6, 7)], "doc_id bigint, length int, offset int")
    assert packing.pack(pieces, 16).columns == ["doc_id", "length", "sequence_id", "offset"]


@pytest.mark.parametrize("block", [30, 10_000])
def test_benchmark_items_of_few_words_and_several_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", block)
    items = spark.createDataFrame([(1, "Blue"), (2, "green tea"), (3, "one two three four"), (4, "a b c d e f"), (5, " . "), (6, None), (7, "BLUE")],
                                  "item_id bigint, text string")
    texts = ["the blue tea", "green, tea!", "green and tea", "zero one two three four", "x a b c d e f y", None, ""]
    found = contamination.find_benchmark_items(docs(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (0, 7), (1, 2), (3, 3), (4, 4)]


def test_empty_tables(spark):
    none = docs(spark, ["a"]).limit(0)
    assert pseudonyms.pseudonymize(none, "key").isEmpty() and licenses.scan_licenses(none).isEmpty()
    pages = spark.createDataFrame([], "page_id bigint, url string")
    assert url_rules.judge_urls(pages, spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")).isEmpty()
    assert vector_links.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).isEmpty()
    assert packing.pack(spark.createDataFrame([], "doc_id bigint, length int"), 16).isEmpty()
