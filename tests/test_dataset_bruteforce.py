"""Dataset and evaluation reports against plain pandas versions."""

import math
import os

import pandas as pd
import pytest

from corpuslabel.plans import dataset_reports as dr
from corpuslabel.plans import model_reports as mr

import cleaned_texts as O

AI = {"cs.AI", "cs.CL", "cs.CV", "cs.LG", "cs.MA", "cs.RO", "stat.ML"}
TASKS = {"ai": AI, "cv": {"cs.CV"}, "nlp": {"cs.CL"}, "ro": {"cs.RO"}, "cyber": {"cs.CR"}}
NAMES = {"cs.AI": "AI", "cs.LG": "AI", "cs.MA": "AI", "stat.ML": "AI", "cs.CL": "NLP",
         "cs.CV": "CV", "cs.RO": "RO", "cs.CR": "Cyber"}


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _cats(s):
    s = _none(s)
    return None if s is None else [p.strip() for p in s.split(" ") if p.strip()]


def _blank(s):
    s = _none(s)
    return s is None or s.strip() == ""


def _key(v):
    """Sort key with NULL lowest."""
    v = _none(v)
    return (0, "") if v is None else (1, v)


def _latest(rows):
    return max(rows, key=lambda r: (_key(r.updated), _key(r.title), _key(r.created),
                                    _key(r.abstract), _key(r.categories)))


def _preprints(data_dir, folder):
    return pd.read_parquet(os.path.join(data_dir, folder, "preprints.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prepare_corpus(spark, data_dir, folder):
    df = _preprints(data_dir, folder)
    usable = {}
    for r in df.itertuples(index=False):
        if _blank(r.title) or _blank(r.abstract) or not _cats(r.categories):
            continue
        usable.setdefault(r.id, []).append(r)
    expected = {}
    for i, rows in usable.items():
        r = _latest(rows)
        text = O.clean_train(r.title + ". " + r.abstract)
        if r.created.year >= 2010 and text != "":
            expected[i] = (O.clean_train(r.title), O.clean_train(r.abstract), tuple(_cats(r.categories)),
                           text, r.created.year)
    got = {r.id: (r.title, r.abstract, tuple(r.categories), r.text, r.year)
           for r in dr.prepare_corpus(spark, os.path.join(data_dir, folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_quality_labels_and_index(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    df = _preprints(data_dir, folder)
    rules = {
        "not_empty": int(len(df) == 0),
        "title_present": sum(_blank(v) for v in df.title),
        "abstract_present": sum(_blank(v) for v in df.abstract),
        "year_present": int(df.created.isna().sum()),
        "ids_unique": len(df) - df.id.nunique(),
        "categories_present": sum(not _cats(v) for v in df.categories),
        "text_not_empty": sum(O.clean_train((_none(t) or "") + ". " + (_none(a) or "")) == ""
                              for t, a in zip(df.title, df.abstract)),
    }
    got = {r.rule: (r.n_violations, r.passed) for r in dr.check_source_quality(spark, base).collect()}
    assert got == {k: (v, v == 0) for k, v in rules.items()}
    labels = sorted((r.id, tuple(r.labels), r.first_label) for r in dr.multi_label(spark, base).collect())
    expected = []
    for i, c in zip(df.id, df.categories):
        names = [NAMES[x] for x in (_cats(c) or []) if x in NAMES]
        expected.append((i, tuple(names), names[0] if names else "False"))
    assert labels == sorted(expected)
    firsts = sorted({e[2] for e in expected} - {"False"})
    index = {r.label: r.label_id for r in dr.label_index(spark, base).collect()}
    assert index == {name: n for n, name in enumerate(["False"] + firsts)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_metrics_and_losses(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    pre = _preprints(data_dir, folder)
    one = {i: _latest(list(g.itertuples(index=False)))
           for i, g in pre.groupby("id", dropna=False)}
    logits = pd.read_parquet(os.path.join(base, "checkpoint_logits.parquet"))
    cells = {}
    for r in logits.itertuples(index=False):
        if r.id not in one:
            continue
        label = int(bool(set(_cats(one[r.id].categories) or []) & TASKS[r.model]))
        l0, l1 = float(r.logits[0]), float(r.logits[1])
        pred = int(l1 > l0)
        hi = max(l0, l1)
        loss = hi + math.log(math.exp(l0 - hi) + math.exp(l1 - hi)) - (l1 if label else l0)
        c = cells.setdefault((r.model, r.checkpoint), [0, 0, 0, 0, 0.0])
        c[(1 - pred) * 2 + (1 - label)] += 1
        c[4] += loss
    losses = {(r.model, r.checkpoint): (r.n, r.loss) for r in mr.log_loss(spark, base).collect()}
    for k, c in cells.items():
        n = sum(c[:4])
        assert losses[k][0] == n and abs(losses[k][1] - c[4] / n) < 1e-9
    final = {m: max(cp for (mm, cp) in cells if mm == m) for m, _ in cells}
    for r in mr.classification_metrics(spark, base).collect():
        tp, fp, fn, tn, _ = cells[(r.model, final[r.model])]
        assert (r.tp, r.fp, r.fn, r.tn) == (tp, fp, fn, tn)
        assert abs(r.f1 - (2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0.0)) < 1e-12
