"""The stages on made-up documents with nulls, repeated rows and columns named like the stages' own."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, found string, component_id long, language int"
ITEM = "what is the largest city of the smallest country that has a coast on two different seas"


def prose(seed, n=80):
    choose = random.Random(seed)
    return " ".join(choose.choices([f"{a}{b}" for a in ("the", "city", "river", "old") for b in ("", "er", "ing", "s", "ly")], k=n))


def documents():
    texts = {i: prose(i) for i in range(1, 31)}
    texts |= {40: texts[1], 41: texts[1], 50: f"{texts[2]} end", 60: f"{prose(60)} {ITEM}", 61: f"{prose(61, 900)} {ITEM}"}
    rows = [(i, t, "en" if i % 3 else None, "web" if i % 2 else None, "x", 5, 6) for i, t in texts.items()]
    return rows + rows[5:6] + [(70, None, None, None, None, None, None), (71, "", "en", "web", "x", 1, 1), (72, "12 !", None, "web", "x", 1, 1)]


@pytest.fixture
def folder(table, tmp_path):
    table(documents(), SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    table([("q1", ITEM), (None, None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_unlabelled_documents_stay(spark, table):
    docs = table([(1, "Some text", None), (2, "12 :-)", None), (3, None, None), (4, "été", None)], "doc_id long, text string, lang string")
    got = pipeline.keep_known_languages(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, "Some text", None), (4, "été", None)]


def test_each_stage_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {"language": {70, 71, 72}, "exact copies": {1, 40}, "near copies": {50}, "benchmark passages": {60}}
    left = sorted(documents(), key=repr)
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        left = [r for r in left if r[0] not in gone[name]]
        got = [tuple(r) for r in docs.collect()]
        # Only the language may be filled in.
        assert sorted([(*r[:2], *r[3:]) for r in got], key=repr) == sorted([(*r[:2], *r[3:]) for r in left], key=repr)
        assert {r[2] for r in got} == {"en"}


def test_run_mixes_what_is_left(spark, folder):
    got = [tuple(r) for r in pipeline.run(spark, folder).collect()]
    allowed = {r[0]: (*r[:2], *r[3:]) for r in documents() if r[0] not in {70, 71, 72, 1, 40, 50, 60}}
    assert got and all((*r[:2], *r[3:]) == allowed[r[0]] for r in got)


def test_empty_table(spark, table, folder):
    docs = table([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
