"""Validity periods and tagged works against plain versions. All rows are made up for the tests."""
import datetime as dt
import random
import unicodedata

from pyspark.sql import Row

from corpuslabel.operators import history, tagging
from corpuslabel.sources.store import TableStore
from corpuslabel.session import fresh_dir

DATES = [dt.date(2024, 1, 1) + dt.timedelta(days=30 * i) for i in range(5)]


def test_periods_give_back_every_snapshot(spark):
    draw = random.Random(1)
    snapshots = {date: [(f"k{i}", draw.choice([None, 0, 1]), draw.choice(["", None])) for i in range(60) if draw.random() < 0.7] for date in DATES}
    snapshots[DATES[3]] = list(snapshots[DATES[2]])
    store = TableStore(spark, fresh_dir(spark, "test-history"))
    for date in reversed(DATES):
        store.snapshot("predictions", spark.createDataFrame(snapshots[date], "id string, year int, name string"), date)
    store.write("predictions_notes", spark.range(1))
    periods = history.validity_periods(store.snapshots("predictions"), "id").persist()
    for date, rows in snapshots.items():
        assert sorted(map(str, history.valid_on(periods, date).collect())) == sorted(str(Row(id=a, year=b, name=c)) for a, b, c in rows)
    rows = sorted(periods.collect(), key=lambda r: (r.id, r.valid_from))
    for a, b in zip(rows, rows[1:]):
        if a.id == b.id:
            assert a.valid_to is not None and a.valid_to <= b.valid_from
            assert a.valid_to < b.valid_from or (a.year, a.name) != (b.year, b.name)
    between = DATES[1] + dt.timedelta(days=3)
    asked = spark.createDataFrame([("k1", between), ("k1", between), ("k2", DATES[0] - dt.timedelta(days=1)), ("none", between)], "id string, day date")
    answers = history.as_of(asked, periods, "id", "day").collect()
    known = {k: (year, name) for k, year, name in snapshots[DATES[1]]}
    assert len(answers) == 4 and all((r.year, r.name) == (known.get("k1", (None, None)) if r.id == "k1" else (None, None)) for r in answers)


def plain_tags(works, concepts):
    squeeze = lambda text: " ".join((text or "").split()).lower()
    found = {}
    for id_, title, abstract, own in works:
        for concept, name in concepts:
            name = squeeze(name)
            for text in map(squeeze, (title, abstract)):
                at = text.find(name) if name else -1
                while at >= 0:
                    sides = text[at - 1:at] + text[at + len(name):at + len(name) + 1]
                    if not any(unicodedata.category(c)[0] in "LMN" for c in sides):
                        found[id_, concept] = any(c["id"] == concept for i, *_, cs in works if i == id_ for c in cs or [])
                    at = text.find(name, at + 1)
    return found


def test_tags_match_a_search_for_each_name(spark):
    concepts = [("c1", "Art"), ("c2", "art "), ("c3", "Modern  art"), ("c4", None), ("c5", " "), ("c6", "art-based art"), ("c7", "é"), ("c8", "2"), ("c9", "x\U0001F600")]
    listed = lambda *ids: [{"id": i, "score": None} for i in ids]
    works = [("w1", "Art-based art", "part of it", listed("c1", None)), ("w2", "modern", "art", None), ("w2", "x", "y", listed("c1")), ("w3", "MODERN\n ART 2", None, []),
             ("w3", "MODERN\n ART 2", None, []), ("w4", None, None, listed("c1")), ("w5", "é é é2", "22 2.", listed("c8")), ("w6", "artart artx\U0001F600", "x\U0001F600", None)]
    schema = "id string, title string, abstract string, concepts array<struct<id string, score double>>"
    found = tagging.tag_works(spark.createDataFrame(works, schema), spark.createDataFrame(concepts, "id string, display_name string")).collect()
    assert {(r.id, r.concept_id): r.listed for r in found} == plain_tags(works, concepts) and len(found) == len({(r.id, r.concept_id) for r in found})
    none = spark.createDataFrame([], "id string, display_name string")
    assert tagging.tag_works(spark.createDataFrame(works, schema), none).count() == 0


def test_tags_of_the_tables(spark, sf0001):
    works = spark.read.parquet(f"{sf0001}/works.parquet").select("id", "title", "abstract", "concepts")
    concepts = spark.read.parquet(f"{sf0001}/concepts.parquet").select("id", "display_name")
    found = {(r.id, r.concept_id): r.listed for r in tagging.tag_works(works, concepts).collect()}
    assert found == plain_tags([tuple(r) for r in works.collect()], [tuple(r) for r in concepts.collect()]) and found
