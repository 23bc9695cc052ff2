"""The pipeline's stages on made-up documents with odd rows, and on an empty table."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(0, 0), (7, 0)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_takes_odd_rows_and_empty_tables(spark, tables, docs, no_docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, no_docs, tables).count() == 0, name
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns and kept.count() > 20, name
    assert corpus_pipeline.STAGES[-1][1](spark, no_docs, tables).count() == 0
