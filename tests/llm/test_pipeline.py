"""The stages on real and odd documents, each on what the one before it kept."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("kind", ["small", "odd", "none"])
def test_stages(spark, small_docs, odd_docs, no_docs, scratch, kind):
    docs = {"small": small_docs, "odd": odd_docs, "none": no_docs}[kind]
    if "n_chars" not in docs.columns:
        docs = docs.selectExpr("doc_id", "text", "lang", "source", "cast(length(text) as long) n_chars")
    counts = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, None).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        counts.append(docs.count())
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            assert docs.where("n_chars <> length(text)").isEmpty()
    assert "sequence_id" in docs.columns
    assert counts[1] == counts[0] and counts[2] <= counts[1]
    assert (counts[-1] > 0) == (kind != "none")
