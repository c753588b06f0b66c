"""Stages of the corpus pipeline on made-up documents."""

import random

import pytest

import corpus_pipeline

RNG = random.Random(9)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 7))) for _ in range(3000)]
TEXTS = [" ".join(RNG.choices(WORDS, k=80)) for _ in range(6)]
# The last columns are named like results of the operators.
SCHEMA = "doc_id long, text string, n_chars long, n_words string, n_removed string, kept string, window string"


def _table(spark, texts):
    return spark.createDataFrame([(i, t, len(t or ""), f"a{i}", "b", None, "c") for i, t in texts], SCHEMA)


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame([(i, 1) for i in range(10)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_keep_columns_named_like_their_results(spark, folder):
    near = TEXTS[0].replace(TEXTS[0].split()[40], "edited", 1)
    docs = _table(spark, [*enumerate(TEXTS), (6, TEXTS[1]), (7, None), (8, ""), (9, near), (None, "short")])
    left = {"quality rules": {*range(7), 9}, "line dedup": {*range(6), 7, 8, 9, None},
            "near duplicates": {*range(6), 7, 8, None}, "secret scans": {*range(10), None}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        rows = found.collect()
        if name == "line dedup":  # 41 and 39 words of the near copy stand beside its edit: too few to go
            assert {r.doc_id: r.text for r in rows}[9] == near
        assert {r.doc_id for r in rows} == left[name], name
        assert all(r.n_removed == "b" and r.n_words == f"a{r.doc_id}" and r.window == "c" for r in rows if r.doc_id is not None)


def test_run_packs_what_the_stages_keep(spark, folder):
    _table(spark, [*enumerate(TEXTS), (6, TEXTS[1]), (7, None)]).write.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(6)) and len({r.sequence_id for r in rows}) == 1


def test_run_of_an_empty_table_is_empty(spark, folder):
    _table(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
