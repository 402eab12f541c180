"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline


def test_documents_stay_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.known_languages(spark, docs, "").count() == 2


def test_one_of_each_group_of_copies_stays(spark):
    text = "the same words stand in both of these documents, one after another"
    docs = spark.createDataFrame([(1, text, None), (2, "quite another text about something else entirely", None), (3, text.upper(), None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}
