"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_one_document_of_each_group_stays_without_and_with_repeated_ids(spark):
    copied, other, third, fourth = (" ".join(f"{w}{i}" for i in range(40)) for w in ("apple", "river", "stone", "cloud"))
    rows = [(None, copied), (None, copied), (None, other), (7, third), (7, fourth), (7, fourth), (9, third), (None, fourth)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted([(copied, 0), (other, 0), (third, 7), (fourth, 7)])
