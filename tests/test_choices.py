"""Multi-label splits, weighted draws, joint labels and varied rows. All rows are made up for the tests."""
import random
from collections import Counter

import numpy as np
import pytest

from corpuslabel.operators import coverage, sampling, selection

SHARES = {"train": 0.7, "validation": 0.15, "test": 0.15}


def test_rare_labels_are_spread_over_the_splits():
    # Each label is rare and never stands alone, so the combinations say little about it.
    draw = random.Random(0)
    sizes = Counter(tuple(sorted(draw.sample("abcdefgh", 3))) for _ in range(300))
    sizes[()] = 7
    quotas = sampling.label_quotas(dict(sizes), SHARES)
    assert all(sum(quotas[labels].values()) == n for labels, n in sizes.items())
    for label in "abcdefgh":
        n = sum(size for labels, size in sizes.items() if label in labels)
        for split, share in SHARES.items():
            assert abs(sum(q[split] for labels, q in quotas.items() if label in labels) - share * n) <= 3
    assert all(abs(sum(q[split] for q in quotas.values()) - share * 307) <= 3 for split, share in SHARES.items())
    assert sampling.label_quotas(dict(reversed(sizes.items())), SHARES) == quotas


def test_multilabel_split_follows_the_quotas(spark):
    draw = random.Random(1)
    rows = [(f"p{i}", [draw.choice(["x", "y", "z"]) for _ in range(draw.randint(0, 4))]) for i in range(500)] + [("none", None)]
    table = spark.createDataFrame(rows, "id string, categories array<string>")
    found = {r.id: r.split for r in sampling.multilabel_split(table).collect()}
    assert found == {r.id: r.split for r in sampling.multilabel_split(table.repartition(3)).collect()} and len(found) == 501
    combination = {i: tuple(sorted(set(c or []))) for i, c in rows}
    quotas = sampling.label_quotas(dict(Counter(combination.values())), SHARES)
    assert Counter((combination[i], split) for i, split in found.items()) == Counter({(c, s): n for c, q in quotas.items() for s, n in q.items() if n})


def test_heavier_rows_are_drawn_more_often(spark):
    rows = spark.createDataFrame([(i, float(1 + 3 * (i % 2))) for i in range(20_000)] + [(-1, 0.0), (-2, None)], "id long, weight double").persist()
    drawn = [r.id for r in sampling.weighted_sample(rows, 2000, "weight").collect()]
    assert len(drawn) == len(set(drawn)) == 2000 and min(drawn) >= 0
    # Four times the weight: a little less than four fifths, since rows are not put back.
    assert 0.76 < sum(i % 2 for i in drawn) / 2000 < 0.82
    assert sampling.weighted_sample(rows.filter("id < 5"), 100, "weight").count() == 5
    assert sampling.weighted_sample(rows.limit(0), 3, "weight").count() == 0


def test_joint_labels_find_the_truth_and_the_weak_checkpoint(spark):
    draw, rows, truth = random.Random(2), [], {}
    right = {100: 0.95, 200: 0.9, 300: 0.6}
    for i in range(4000):
        truth[f"p{i}"] = int(draw.random() < 0.4)
        for checkpoint, rate in right.items():
            predicted = truth[f"p{i}"] if draw.random() < rate else 1 - truth[f"p{i}"]
            rows.append((f"p{i}", "ai", checkpoint, [0.0, 1.0 if predicted else -1.0], None))
    table = spark.createDataFrame(rows, "id string, model string, checkpoint long, logits array<float>, label int")
    labels, rates = selection.joint_labels(selection.outcomes(table))
    found = {r.id: r.label for r in labels.collect()}
    assert sum(found[i] == y for i, y in truth.items()) > 0.94 * len(truth) and len(found) == len(truth)
    for r in rates.collect():
        assert r.sensitivity == pytest.approx(right[r.checkpoint], abs=0.05) and r.specificity == pytest.approx(right[r.checkpoint], abs=0.05)
        assert r.positive_share == pytest.approx(0.4, abs=0.04)


@pytest.mark.parametrize("part", [10_000, 60])
def test_varied_rows_reach_every_cluster(spark, monkeypatch, part):
    monkeypatch.setattr(coverage, "PART", part)
    draw = np.random.default_rng(3)
    centres = 100 * draw.standard_normal((12, 5))
    rows = [(i, (centres[i % 12] + draw.standard_normal(5)).tolist()) for i in range(700)]
    bad = [(1000, None), (1001, []), (1002, [None] * 5), (1003, [float("nan")] * 5)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    found = coverage.varied_rows(table, 12, "vec_id", "embedding").collect()
    assert sorted(r.id % 12 for r in found) == list(range(12)) and sorted(r["rank"] for r in found) == list(range(1, 13))
    chosen = np.array([rows[r.id][1] for r in found])
    assert max(np.linalg.norm(chosen - v, axis=1).min() for _, v in rows) < 12
    assert coverage.varied_rows(table.filter("vec_id = 3"), 12, "vec_id", "embedding").count() == 1
    assert coverage.varied_rows(table.limit(0), 12, "vec_id", "embedding").count() == 0
