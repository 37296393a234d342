"""The stages in sequence, over small tables and over odd rows."""

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_only_drop_rows(spark, tmp_path, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    before = {(r.doc_id, r.text) for r in docs.collect()}
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / str(k)))
        after = spark.read.parquet(str(tmp_path / str(k)))
        assert after.dtypes == docs.dtypes
        rows = [(r.doc_id, r.text) for r in after.collect()]
        assert 0.5 * len(before) < len(rows) and set(rows) <= before
        docs, before = after, set(rows)
    assert len(rows) == len({"".join(x for x in (t or "") if x not in " \t\n\v\f\r") for _, t in rows})
    stage = corpus_pipeline.STAGES[-1][1]
    assert stage(spark, docs, data_dir).count() == len(rows)
