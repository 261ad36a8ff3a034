"""The pipeline on a small table folder: what each stage must drop is gone."""

from __future__ import annotations

import os

import corpus_pipeline
from cadence.tables import read_table


def test_stages_keep_columns_and_drop_what_they_reject(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = read_table(spark, tables, "documents")
    before = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, tables)
        assert after.schema == docs.schema and 0 < after.count() < before.count()
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, before, tables)
    assert packed.select("doc_id").distinct().count() == before.count()
