"""Cut-offs and confidence of checkpoints against plain versions on made-up logits."""
import math
import random

import numpy as np
import pytest

from corpuslabel.operators import selection, stats

SCHEMA = "id string, model string, checkpoint long, logits array<float>, label int"


def draw_rows(papers=300):
    draw, rows = random.Random(2), []
    for i in range(papers):
        for model in ("ai", "cv", "none"):
            label = int(model != "none" and draw.random() < 0.3)
            for checkpoint in (100, 200, 300):
                score = round(draw.gauss(label * checkpoint / 150, 1), 1)
                rows.append((f"p{i}", model, checkpoint, [0.0, score], label))
    return rows


def f1(pairs):
    tp = sum(p and y for p, y in pairs)
    return 2 * tp / max(1, sum(p for p, _ in pairs) + sum(y for _, y in pairs))


def test_running_totals_over_ranges(spark):
    rows = spark.createDataFrame([(g, i, i % 7) for g in "ab" for i in range(500)], "g string, i int, n int").repartition(5)
    for r in stats.running_totals(rows, ["g"], "i", ["n"]).collect():
        assert (r.n_so_far, r.n_total) == (sum(x % 7 for x in range(r.i + 1)), sum(x % 7 for x in range(500)))


def test_cutoffs_match_a_trial_of_every_score(spark):
    rows = draw_rows()
    found = {(r.model, r.checkpoint): r for r in selection.best_cutoffs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 9
    for (model, checkpoint), r in found.items():
        scored = [(float(np.float32(logits[1])), y) for _, m, c, logits, y in rows if (m, c) == (model, checkpoint)]
        positives = sum(y for _, y in scored)
        assert r.positives == positives
        if not positives:
            assert (r.cutoff, r.threshold, r.precision, r.recall, r.f1, r.average_precision) == (None,) * 6
            continue
        trials = {c: [(s >= c, y) for s, y in scored] for c in sorted({s for s, _ in scored}, reverse=True)}
        best = max(trials, key=lambda c: (f1(trials[c]), c))
        tp = sum(p and y for p, y in trials[best])
        assert (r.cutoff, r.f1) == (best, pytest.approx(f1(trials[best]))) and r.f1 >= f1([(s > 0, y) for s, y in scored])
        assert (r.precision, r.recall) == (tp / sum(p for p, _ in trials[best]), tp / positives)
        assert r.threshold == pytest.approx(1 / (1 + math.exp(-best)))
        area, before = 0, 0
        for pairs in trials.values():
            hits = sum(p and y for p, y in pairs)
            area, before = area + hits / sum(p for p, _ in pairs) * (hits - before) / positives, hits
        assert r.average_precision == pytest.approx(area)


def test_confidence_matches_resampled_papers(spark):
    rows = draw_rows(120)
    table = spark.createDataFrame(rows, SCHEMA)
    found = {(r.model, r.checkpoint): r for r in selection.checkpoint_confidence(table).collect()}
    assert found == {(r.model, r.checkpoint): r for r in selection.checkpoint_confidence(table.repartition(7, "label").union(table.limit(0))).collect()}
    draw = np.random.default_rng(3)
    for model in ("ai", "cv", "none"):
        label = np.array([y for _, m, c, _, y in rows if (m, c) == (model, 100)])
        predicted = np.array([[logits[1] > 0 for _, m, c, logits, _ in rows if (m, c) == (model, checkpoint)] for checkpoint in (100, 200, 300)])
        drawn = []
        for _ in range(3000):
            papers = draw.integers(0, len(label), len(label))
            drawn.append([f1(list(zip(p[papers].tolist(), label[papers].tolist()))) for p in predicted])
        drawn = np.array(drawn)
        assert sum(found[model, c].best_share for c in (100, 200, 300)) == pytest.approx(1)
        for i, c in enumerate((100, 200, 300)):
            r = found[model, c]
            assert r.f1 == pytest.approx(f1(list(zip(predicted[i].tolist(), label.tolist()))))
            assert r.best_share == pytest.approx((drawn.argmax(axis=1) == i).mean(), abs=0.05)
            assert (drawn[:, i] < r.f1_low).mean() <= 0.05 and (drawn[:, i] <= r.f1_low).mean() >= 0.01
            assert (drawn[:, i] > r.f1_high).mean() <= 0.05 and (drawn[:, i] >= r.f1_high).mean() >= 0.01


def test_a_paper_has_a_topic_if_any_of_its_rows_has(spark):
    preprints = spark.createDataFrame([("p", "math.GT"), ("p", "cs.CV cs.RO"), ("q", None)], "id string, categories string")
    logits = spark.createDataFrame([(i, m, 1, [0.0, 1.0]) for i in ("p", "q", "gone") for m in ("cv", "cyber")], "id string, model string, checkpoint long, logits array<float>")
    assert {(r.id, r.model): r.label for r in selection.with_any_label(logits, preprints).collect()} == {
        ("p", "cv"): 1, ("p", "cyber"): 0, ("q", "cv"): 0, ("q", "cyber"): 0, ("gone", "cv"): 0, ("gone", "cyber"): 0}
