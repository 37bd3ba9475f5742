"""The pipeline's stages on odd tables: what each drops, keeps and changes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from phaselens.sources.workspace import materialize, with_row_key
from tests.conftest import sf_dir


def _documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


def _ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is not None, i))


def test_stages_keep_and_drop(spark):
    prose = " ".join(f"word{i} other" for i in range(300))
    near = prose.replace("word150 ", "wort150 ")
    rows = [(1, prose, "en", "a", 1), (2, prose, "en", None, None), (3, near, "en", "a", 1), (4, None, None, "b", 1), (5, "12 %", "en", "b", 1),
            (6, "und der nicht die einzig anderen", "de", "b", 1), (6, "und der nicht die einzig anderen", "de", "b", 1),
            (None, "call +1 (555) 010-9999 now", None, "b", 1)]  # made up for the test
    docs = _documents(spark, rows)
    first, second, third, fourth, last = (stage for _, stage in corpus_pipeline.STAGES)
    known = first(spark, docs, "")
    assert known.columns == docs.columns and _ids(known) == [None, 1, 2, 3, 6, 6] and known.where("lang is null").count() == 0
    single = second(spark, known, "").cache()
    assert single.columns == docs.columns and _ids(single) == [None, 2, 3, 6]
    apart = third(spark, single, "")
    assert apart.columns == docs.columns and _ids(apart) == [None, 2, 6]
    masked = fourth(spark, apart, "")
    assert masked.columns == docs.columns and masked.where("doc_id is null").first().text == "call [PHONE] now"
    assert _ids(last(spark, masked, "")) == [None, 2, 6]


@pytest.mark.parametrize("stored", [False, True])
def test_different_texts_stay_whatever_their_ids(spark, stored):
    prose = [" ".join(f"{name}{i}" for i in range(200)) for name in "abcdef"]
    rows = [(7, prose[0]), (7, prose[1]), (9, prose[0]), (None, prose[2]), (None, prose[3]), (None, prose[3]), (None, prose[4]), (7, prose[5]), (None, prose[5])]
    docs = _documents(spark, [(i, t, "en", "a", 1) for i, t in rows])
    docs = materialize(docs) if stored else docs
    want = Counter([(9, prose[0]), (7, prose[1]), (None, prose[2]), (None, prose[3]), (None, prose[4]), (7, prose[5])])
    single = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in single.collect()) == want
    apart = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in apart.collect()) == want - Counter([(9, prose[0])]) + Counter([(7, prose[0])])


def test_empty_table_passes_every_stage(spark):
    docs = _documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_selection_shuffles_texts_once(spark):
    docs = with_row_key(spark.read.parquet(sf_dir("sf0.001") + "/documents.parquet"))
    ids = docs.where(F.col("doc_id") > 5).hint("merge")
    plan = corpus_pipeline._only(docs, ids)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2  # the texts and the ids


def test_other_columns_pass_through_whatever_their_name(spark, odd_docs):
    docs = odd_docs.selectExpr("doc_id", "text", "'en' as lang", "'web' as source", "1L as n_chars", "doc_id as score", "cast(doc_id as string) as _row", "-doc_id as _learned",
                               "doc_id + 1 as lang_pred", "doc_id + 2 as kept")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        rows = got.collect()
        assert rows and all((r.score, r._row, r._learned, r.lang_pred, r.kept) == (r.doc_id, str(r.doc_id), -r.doc_id, r.doc_id + 1, r.doc_id + 2) for r in rows)
