"""Repeated ids: only their rows are compared, and the result is that of comparing all."""

import datetime as dt

from corpuslabel.operators import corpus
from corpuslabel.plans.datasets import quarantined_rows

PREPRINT = "id string, created date, updated date, title string, abstract string, categories string"
DAY = dt.date(2020, 1, 1)


def test_latest_row_per_id_stays(spark):
    later = dt.date(2021, 1, 1)
    rows = [("a", DAY, None, "old", "x", "cs.AI"), ("a", DAY, later, "new", "x", "cs.AI"),
            ("b", DAY, None, "only", "x", "cs.CL"),
            ("c", DAY, DAY, "first", "x", "cs.CL"), ("c", DAY, DAY, "second", "x", "cs.CL"),
            (None, DAY, None, "no id", "x", "cs.CL"), (None, DAY, DAY, "no id, later", "x", "cs.CL")]
    preprints = spark.createDataFrame(rows, PREPRINT)
    kept = {(r["id"], r["title"]) for r in corpus.dedupe_by_id(preprints).collect()}
    assert kept == {("a", "new"), ("b", "only"), ("c", "second"), (None, "no id, later")}
    assert corpus.dedupe_by_id(preprints.limit(0)).count() == 0


def test_unusable_latest_row_gives_way_to_an_older_one(spark):
    preprints = spark.createDataFrame([
        ("a", DAY, None, "old", "x", "cs.AI"), ("a", DAY, DAY, "  ", "x", "cs.AI"),
        ("b", DAY, None, "same", "x", "cs.AI"), ("b", DAY, None, "same", "x", "cs.AI")], PREPRINT)
    assert sorted((r["id"], r["title"]) for r in corpus.prepare_corpus(preprints).collect()) == [
        ("a", "old"), ("b", "same")]
    assert sorted((r["id"], r["reason"]) for r in quarantined_rows(preprints).collect()) == [
        ("a", "presence"), ("b", "older_repeat")]


def test_repeated_works_and_languages_collapse(spark):
    works = spark.createDataFrame(
        [("w", "Deep nets", "", DAY), ("w", "Deep nets", "", DAY), ("v", "One", None, DAY)],
        "id string, title string, abstract string, publication_date date")
    # Two language rows of one work: title alone and title with the empty abstract read the same once cleaned.
    languages = spark.createDataFrame([("w", "en", "fr"), ("w", "en", "en"), ("v", "en", None)],
                                      "id string, title_lang string, abstract_lang string")
    got = corpus.eligible_secondary(works, languages)
    texts = {(r["orig_id"], r["text"]) for r in got.collect()}
    assert got.count() == len(texts)
    assert {i for i, _ in texts} == {"v", "w"}
