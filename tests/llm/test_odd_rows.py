"""Rows without ids, texts or sources, repeated rows and clashing column names, on small made-up texts."""

from __future__ import annotations

import pytest

import corpus_pipeline
from moneyvote.llm import (mixing, near_copies, packing, quality_scorer, quality_votes, repeated_passages, sharding,
                           spot_signatures, surrogates, toxicity)
from moneyvote.llm.saved import saved
from tests.llm.test_corpus_operators import SCHEMA, _prose


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(None, _prose(1, 100)), (1, _prose(1, 100)), (None, _prose(2, 120)), (None, None), (4, ""),
             (5, _prose(3, 300)), (6, _prose(4, 90)), (5, _prose(3, 300)), (None, _prose(2, 120))]
    return spark.createDataFrame([(key, text, None, "s" if key else None, None, 1, "clash", None)
                                  for key, text in texts], SCHEMA)


@pytest.mark.parametrize("operator", [
    spot_signatures.fingerprint_edits, mixing.mix_sources, quality_scorer.score_quality, surrogates.with_surrogates,
    repeated_passages.drop_repeated_passages, sharding.balanced_shards, quality_votes.judge_quality,
    packing.pack_documents])
def test_every_row_has_a_result(docs, operator):
    assert sorted(str(r.doc_id) for r in operator(docs).collect()) == sorted(str(r.doc_id) for r in docs.collect())


def test_labels_without_ids_teach_nothing(spark, docs):
    labels = spark.createDataFrame([(1, 1), (4, 0), (None, 1)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, labels).collect()
    assert len(scores) == 9 and all(0 <= r.score <= 1 for r in scores)


def test_near_copies_keep_rows_without_ids(docs):
    assert sorted(r.doc_id for r in near_copies.near_copy_classes(docs).collect()) == [1, 4, 5, 5, 6]
    kept = [r.doc_id for r in near_copies.one_of_each(docs).collect()]
    assert kept.count(None) == 4 and sorted(k for k in kept if k) == [1, 4, 5, 6]


def test_pipeline_stages_keep_columns_and_good_rows(spark, docs):
    rows = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = saved(stage(spark, rows, ""), "stage-test")
        assert rows.columns == docs.columns
        # Only the texts without words go; the repeated row goes with the near copies.
        assert {r.doc_id for r in rows.collect()} == {None, 1, 5, 6}, name
    packed = corpus_pipeline.STAGES[-1][1](spark, rows, "")
    assert packed.selectExpr("sum(length)").first()[0] > 0
