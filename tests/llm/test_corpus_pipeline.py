"""The pipeline's toxicity stage on small folders made here."""

from __future__ import annotations

import warnings

import corpus_pipeline


def made_up_folder(spark, folder, labelled):
    """The texts and their labels are made up for the test; "grobnik" stands for a toxic word."""
    texts = [(k, f"the river runs past house {k % 7} " + ("grobnik" if k % 3 == 0 else "garden")) for k in range(240)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k % 3 == 0)) for k in range(240) if labelled]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")


def kept(spark, folder):
    new = spark.createDataFrame([(1000, "a garden by the river"), (1001, "grobnik by the river")], "doc_id long, text string")
    return [r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, new, folder).collect()]


def test_new_documents_are_judged_by_the_labelled_ones(spark, scratch):
    made_up_folder(spark, scratch, labelled=True)
    assert kept(spark, scratch) == [1000]


def test_all_documents_stay_without_labels(spark, scratch):
    made_up_folder(spark, scratch, labelled=False)
    with warnings.catch_warnings(record=True) as said:
        warnings.simplefilter("always")
        assert kept(spark, scratch) == [1000, 1001]
    assert any("labelled" in str(w.message) for w in said)
