"""Every stage of the pipeline on made-up documents with odd rows and clashing column names."""

import os

import pytest

import corpus_pipeline
from floodmesh.session import checkpoint_dir

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, text_hash string, cluster string, _id string, "
    "_hash int, others string, `a.b` string"
)
ITEM = "How many grey geese cross the wide river before the first snow falls in autumn?"
LINE = "Subscribe to our weekly letter about gardens"
PROSE = "The old mill by the lake was sold to a baker who wanted to grind rye and wheat for the whole valley"
OTHER = "Nobody knew why the lighthouse keeper painted all seven doors green during that long and stormy winter"
TEXTS = {
    1: f"{PROSE}\n{LINE}",
    2: PROSE.upper(),
    3: f"{OTHER}\n{LINE}",
    4: f"We read this aloud: {ITEM} Then we went home and talked about birds until midnight",
    5: "12 34",
    6: None,
    7: "",
    8: LINE,
}


def _rows(texts):
    return [(i, t, "en" if i != 3 else None, "web", len(t or ""), "h", "c", "i", 1, "o", "ab") for i, t in texts]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(_rows([*TEXTS.items(), (3, TEXTS[3]), (None, OTHER[::-1])]), SCHEMA)


@pytest.fixture
def folder(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", ITEM), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def _kept(stage, spark, docs, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(r[5:] == ("h", "c", "i", 1, "o", "ab") for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def _expected(docs, without=(), changed=None):
    rows = [(r.doc_id, (changed or {}).get(r.doc_id, r.text)) for r in docs.collect() if r.doc_id not in without]
    return sorted(rows, key=str)


def test_languages(spark, docs, folder):
    assert _kept(corpus_pipeline.keep_known_languages, spark, docs, folder) == _expected(docs, {5, 6, 7})


def test_lines(spark, docs, folder):
    # Document 2 is one line, which document 1 holds in small letters.
    changed = {3: OTHER, 6: ""}
    assert _kept(corpus_pipeline.drop_repeated_lines, spark, docs, folder) == _expected(docs, {2, 8}, changed)


def test_near_duplicates(spark, docs, folder):
    short = docs.where("doc_id in (2, 3, 4) or doc_id is null").union(spark.createDataFrame(_rows([(9, PROSE)]), SCHEMA))
    want = [(i, TEXTS[i]) for i in (2, 3, 4)] + [(None, OTHER[::-1])]
    assert _kept(corpus_pipeline.keep_one_of_near_duplicates, spark, short, folder) == sorted(want, key=str)


def test_contamination(spark, docs, folder):
    assert _kept(corpus_pipeline.drop_contaminated, spark, docs, folder) == _expected(docs, {4})


def test_whole_run_leaves_one_table(spark, folder):
    scratch = checkpoint_dir(spark).removeprefix("file:")
    tables = lambda: {name for name in os.listdir(scratch) if name.startswith("floodmesh-")}
    before = tables()
    found = corpus_pipeline.run(spark, folder)
    assert len(tables() - before) == 1
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == {1, 3, None} and found.count() == 3
    assert all(len(r.ids) == 4 * r.n_tokens > 0 for r in rows.values())


def test_empty_table(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0
