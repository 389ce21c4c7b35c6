"""All stages together over the smallest tables and the odd ones."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_pass_documents_on(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{data}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    pieces = corpus_pipeline.run(spark, data).collect()
    left = {p.doc_id for p in pieces}
    assert left < ids and len(left) > len(ids) / 2


def test_rejected_rows_without_id_take_no_others_along(spark, tmp_path):
    item = "the quick brown fox jumps over the lazy dog near the old stone bridge"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (None, "a clean text"), (2, "another")], "doc_id long, text string")
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(r.text for r in left.collect()) == ["a clean text", "another"]


def test_one_of_near_copies_stays_also_without_id(spark):
    docs = spark.createDataFrame([(i, "the same few words") for i in (None, 5, 7)] + [(None, "something else entirely")],
                                 "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.text for r in left.collect()) == ["something else entirely", "the same few words"]


def test_one_of_equal_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a text in two rows", "x"), (1, "a text in two rows", "y"), (1, "of another kind", "x")],
                                 "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.text for r in left.collect()) == ["a text in two rows", "of another kind"]
