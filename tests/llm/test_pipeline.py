"""The stages of the corpus pipeline on odd rows: missing ids, repeated rows and columns with clashing names."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars int, score string, removed_lines string, number string"
COPY = "the quick red fox jumps over a lazy dog while nine small birds sing in tall trees"
QUESTION = "A farmer sells 12 apples for 3 euros and later buys 12 pears, how much is left today?"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(1, COPY), (2, COPY), (None, COPY), (3, "one of a kind"), (3, "one of a kind"), (None, QUESTION), (4, f"So: {QUESTION}"), (5, None), (6, "")]
    return spark.createDataFrame([(i, t, len(t or ""), "a", "b", "c") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_near_duplicates_keep_one_row(spark, docs, root):
    kept = corpus_pipeline.drop_similar(spark, docs, root)
    assert kept.columns == docs.columns and ids(kept) == [1, 3, 4, 5, 6]  # the question alone is a near copy of document 4


def test_near_duplicates_are_found_without_a_copy_of_the_texts(spark, root, monkeypatch):
    """Rows that arrived again leave one, whatever else is null in them; rows without words all stay."""
    written, save = [], corpus_pipeline.saved
    monkeypatch.setattr(corpus_pipeline, "saved", lambda df, label: written.append(df.columns) or save(df, label))
    rows = [(1, COPY, None, "x"), (1, COPY, None, "x"), (1, COPY, "x", None), (None, COPY[4:], "x", "x"), (7, "", None, None), (7, "", None, None), (8, "other", "x", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, again string").repartition(2)
    kept = corpus_pipeline.drop_similar(spark, docs, root)
    assert ids(kept) == [1, 7, 7, 8] and kept.columns == docs.columns
    assert written and not any("text" in columns for columns in written)


def test_benchmark_leaks_go_without_an_id_too(spark, docs, root):
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, root)
    assert kept.columns == docs.columns and ids(kept) == [1, 2, 3, 3, 5, 6, None]


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_toxic, corpus_pipeline.drop_repeated_lines])
def test_stages_keep_clean_rows_and_their_columns(spark, docs, root, stage):
    kept = stage(spark, docs, root)
    assert kept.schema.names == docs.columns and kept.count() == docs.count()
    assert {(r.score, r.removed_lines, r.number) for r in kept.collect()} == {("a", "b", "c")}


def test_tokens_decode(spark, docs, root):
    rows = corpus_pipeline.add_tokens(spark, docs, root).collect()
    assert len(rows) == docs.count() and all(r.decodes for r in rows)
