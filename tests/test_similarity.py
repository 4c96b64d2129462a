"""Links found by text, against a comparison of every pair."""
from pyspark.sql import functions as F

from corpuslabel.operators import similarity
from corpuslabel.plans import link_reports


def best_of_all(records, targets):
    best = {}
    for id_, words in records:
        for target, others in targets:
            a, b = set(words), set(others)
            if a | b and 5 * len(a & b) >= 4 * len(a | b):
                match = (-len(a & b) / len(a | b), target)
                best[id_] = min(best.get(id_, match), match)
    return {id_: (target, -distance) for id_, (distance, target) in best.items()}


def test_best_matches_equal_those_of_all_pairs(spark):
    import random

    draw = random.Random(0)
    vocabulary = [f"w{i}" for i in range(40)]
    bases = [draw.sample(vocabulary, draw.randint(1, 25)) for _ in range(30)]

    def variant():
        words = list(draw.choice(bases))
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        return sorted(set(words), key=lambda _: draw.random())

    records = [(f"r{i % 350}", variant()) for i in range(400)] + [("empty", []), ("five", list("abcde")), ("none", ["alone"])]
    targets = [(f"t{i:03}", variant()) for i in range(150)] + [("t-empty", []), ("four", list("abcd"))]
    table = lambda rows: spark.createDataFrame(rows, "id string, words array<string>")
    found = similarity.best_matches(table(records), table(targets)).collect()
    assert {r.id: (r.target_id, r.similarity) for r in found} == best_of_all(records, targets)
    assert len(found) == len({r.id for r in found}) > 150
    assert similarity.best_matches(table(records).limit(0), table(targets)).count() == 0


def test_texts_of_a_small_vocabulary_are_told_apart_before_their_words_are_joined(spark):
    import random

    draw = random.Random(1)
    texts = [draw.sample(range(200), draw.randint(50, 60)) for _ in range(600)]
    near = [words[2:] + [200 + i, 400 + i] for i, words in enumerate(texts[:40])]
    rows = [(i, i < 300, [f"w{word}" for word in words]) for i, words in enumerate(texts + near)]
    sets = spark.createDataFrame(rows, "number long, is_left boolean, words array<string>")
    pairs = {tuple(pair) for pair in similarity.similar_sets(sets).collect()}
    # Nearly all of the 102,000 pairs share a word that is no more frequent than others.
    assert pairs >= {(i, 600 + i) for i in range(40)} and len(pairs) < 60


def test_a_text_is_entered_under_few_words(spark):
    rows = [(i, i < 40, [f"w{(7 * i + j) % 500}" for j in range(60 + i % 40)]) for i in range(80)]
    sets = spark.createDataFrame(rows, "number long, is_left boolean, words array<string>")
    words = sum(len(r[2]) for r in rows if r[1])
    left, right = similarity.entries(sets, 80)
    # A fifth of the words of either side, and a few more where sizes of two classes can match.
    assert left.count() < 0.23 * words and right.count() < 0.35 * words
    assert left.select("left").distinct().count() == right.select("right").distinct().count() == 40


def test_sizes_meet_in_a_class(spark):
    sizes = spark.range(1, 3000).select(F.col("id").cast("int").alias("n")).select("n", similarity.size_class(F.col("n")).alias("least")).collect()
    assert all(r.least <= r.n < r.least * 9 / 8 + 1 for r in sizes)
    assert [r.least for r in sizes] == sorted(r.least for r in sizes) and sizes[94].least == 88


def test_rare_words_come_first(spark):
    sets = spark.createDataFrame([(["common", "rare"],), (["common", "b", "a"],), (None,), ([],)], "words array<string>")
    assert [r.words for r in similarity.rarest_first(sets).collect()] == [["rare", "common"], ["a", "b", "common"], None, []]


def test_links_of_the_tables_match_all_pairs(spark, sf0001):
    words = lambda table, id_, *fields: [(r[0], r[1]) for r in spark.read.parquet(f"{sf0001}/{table}.parquet").select(
        id_, link_reports.compared_words(*fields)).collect()]
    expected = best_of_all(words("works", "id", "title", "abstract"), words("merged_papers", "merged_id", "title_english", "abstract_english"))
    links = link_reports.crosswalk(spark, sf0001).collect()
    rows = link_reports.link_records(spark, sf0001).collect()
    assert {r.orig_id: (r.merged_id, r.similarity) for r in rows} == expected and len(expected) > 5
    assert all(r.known == ((r.orig_id, r.merged_id) in {tuple(x) for x in links}) for r in rows)
    quality = link_reports.link_quality(spark, sf0001).first()
    known = sum(r.known for r in rows)
    assert tuple(quality) == (len(rows), len(links), known, known / len(rows), known / len(links))
