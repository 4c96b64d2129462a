"""Stages of the corpus pipeline on small tables made up for the tests."""
import corpus_pipeline


def test_documents_stay_when_none_states_a_language(spark):
    texts = ["some words", "日本語", "12 ... 34", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.language_id(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]
