"""The pipeline from raw documents to packed sequences, on rows made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from conftest import rows_of

SCHEMA = "doc_id long, text string, lang string, n_chars long, `a.b` string, secret_spans string"
WORDS = {
    "en": "the river carries small boats past old mills and quiet farms while children watch from wooden bridges".split(),
    "de": "der Fluss trägt kleine Boote an alten Mühlen vorbei und die Kinder schauen von hölzernen Brücken zu".split(),
}


def prose(lang: str, seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    item = prose("en", 999, 30)
    copied, near = prose("en", 1), prose("en", 1).split()
    near[30] = "changed"
    secret = f"{prose('de', 3)} password = made-up-for-this-test {prose('de', 4)}"
    texts = [
        *[(k, prose("en" if k % 2 else "de", k)) for k in range(100, 130)],
        *[(5, copied)] * 3,  # repeated rows
        (None, copied),
        (6, " ".join(near)),
        (7, f"{prose('en', 8)} {item} {prose('en', 9)}"),
        (8, secret),
        *[(None, prose("de", 10))] * 2,
        (None, prose("de", 11)),
        (9, None),
        (10, ""),
        (11, "12 345 -- 6"),
    ]
    rows = [(i, t, None if t is None else "de" if "der " in t else "en", len(t or ""), "kept", "own") for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns and found.schema.simpleString() == docs.schema.simpleString()
        docs = corpus_pipeline.stored(found)
        seen.append(sorted((r.doc_id or -1) for r in docs.collect()))
    usual = list(range(100, 130))
    assert seen[0] == [-1] * 4 + [5, 5, 5, 6, 7, 8, *usual]
    assert seen[1] == [-1] * 2 + [5, 7, 8, *usual]
    assert seen[2] == seen[3] == [-1] * 2 + [5, 8, *usual]
    rows = {r.doc_id: r for r in docs.collect()}
    assert "[SECRET]" in rows[8].text and "made-up" not in rows[8].text
    assert all(r.n_chars == len(r.text) and r["a.b"] == "kept" and r.secret_spans == "own" for r in rows.values())


def test_the_whole_pipeline_packs_every_document_kept(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.where("start = 0").count() == 34


def test_an_empty_table_gives_no_sequences(spark, folder, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert rows_of(corpus_pipeline.run(spark, str(tmp_path))) == []
