"""The incremental refresh operators against a plain pandas version that
uses the plain-Python serving cleaner, on the real tables."""

import os

import pandas as pd
import pytest

from corpuslabel.functions.labels import FLAG_COLUMNS
from corpuslabel.plans import refresh_reports as rr

import cleaned_texts as O


def _load(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def norm(v):
    v = _none(v)
    return O.clean_serve("" if v is None else v)


def fallback(t, a):
    t, a = _none(t), _none(a)
    if a is None:
        return t
    if t is None:
        return a
    return t + ". " + a


def _eligible_primary(base):
    p = _load(base, "merged_papers")
    rows = {}
    for r in p.itertuples(index=False):
        year = _none(r.year)
        if year is None or year < 2010 or (_none(r.title_english) is None and _none(r.abstract_english) is None):
            continue
        rows[r.merged_id] = (r.title_english, r.abstract_english, int(year),
                             O.clean_serve(fallback(r.title_english, r.abstract_english)))
    return rows


def _pending(base):
    eligible = _eligible_primary(base)
    state = _load(base, "paper_state")
    keys = {(r.merged_id, norm(r.title_english), norm(r.abstract_english)) for r in state.itertuples(index=False)}
    return eligible, {mid: (v[2], v[3]) for mid, v in eligible.items()
                      if (mid, norm(v[0]), norm(v[1])) not in keys}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pending_inputs(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    _, expected = _pending(base)
    got = {r.id: (r.year, r.text) for r in rr.pending_inputs(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_primary(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    eligible, pending = _pending(base)
    state = _load(base, "paper_state")
    logits = {r.id: r for r in _load(base, "model_logits").itertuples(index=False)}
    expected = set()
    for mid, (year, _) in pending.items():
        if mid in logits:
            lg = logits[mid]
            flags = [bool(getattr(lg, m)[1] > getattr(lg, m)[0]) for m in ("ai", "cyber", "nlp", "cv", "ro")]
            expected.add((mid, year, *flags, *flags, mid))
    for r in state.itertuples(index=False):
        e = eligible.get(r.merged_id)
        if e and r.merged_id not in pending and norm(e[0]) == norm(r.title_english) \
                and norm(e[1]) == norm(r.abstract_english):
            expected.add((r.merged_id, int(r.year), *[bool(getattr(r, c)) for c in FLAG_COLUMNS], r.legacy_id))
    got = {tuple(r) for r in rr.merge_primary(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transfer_predictions(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    eligible = _eligible_primary(base)
    preds = _load(base, "paper_state")
    links = _load(base, "source_links")
    works = _load(base, "works")
    langs = _load(base, "work_languages")
    lang_rows = {}
    for r in langs.itertuples(index=False):
        lang_rows.setdefault(r.id, []).append((_none(r.title_lang), _none(r.abstract_lang)))
    work_rows = {}
    for r in works.itertuples(index=False):
        d = _none(r.publication_date)
        work_rows.setdefault(r.id, []).append((_none(r.title), _none(r.abstract), None if d is None else d.year))
    expected = set()
    for p in preds.itertuples(index=False):
        if p.merged_id not in eligible:
            continue
        pt, pa = _none(eligible[p.merged_id][0]), _none(eligible[p.merged_id][1])
        for link in links[(links.merged_id == p.merged_id) & (links.dataset == "openalex")].itertuples(index=False):
            for (wt, wa, wy) in work_rows.get(link.orig_id, []):
                for (tl, al) in lang_rows.get(link.orig_id, [(None, None)]):
                    ok_t = norm(wt) == norm(pt) or (pt is None and tl is not None and tl != "en")
                    ok_a = norm(wa) == norm(pa) or (pa is None and al is not None and al != "en")
                    if ok_t and ok_a:
                        expected.add((link.orig_id, *[bool(getattr(p, c)) for c in FLAG_COLUMNS], wt, wa, wy))
    got = {tuple(r) for r in rr.transfer_predictions(spark, base).collect()}
    assert got == expected


def _eligible_secondary(base):
    works = _load(base, "works")
    langs = _load(base, "work_languages")
    lang_rows = {}
    for r in langs.itertuples(index=False):
        lang_rows.setdefault(r.id, []).append((_none(r.title_lang), _none(r.abstract_lang)))
    rows = set()
    for r in works.itertuples(index=False):
        d = _none(r.publication_date)
        year = None if d is None else d.year
        if year is None or year < 2010:
            continue
        t, a = _none(r.title), _none(r.abstract)
        for tl, al in lang_rows.get(r.id, [(None, None)]):
            if not ((t is not None and tl == "en") or (a is not None and al == "en")):
                continue
            if a is None or (al is not None and al != "en"):
                raw = t
            elif t is None or (tl is not None and tl != "en"):
                raw = a
            else:
                raw = t + ". " + a
            rows.add((r.id, t, a, O.clean_serve(raw), year))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_eligible_secondary_and_linked_pending(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    eligible = _eligible_secondary(base)
    got = {tuple(r) for r in rr.eligible_secondary(spark, base).collect()}
    assert got == eligible
    state = _load(base, "work_state")
    keys = {(r.orig_id, norm(r.title), norm(r.abstract)) for r in state.itertuples(index=False)}
    moved = {r.orig_id for r in rr.transfer_predictions(spark, base).collect()}
    expected = {(i, text, y) for (i, t, a, text, y) in eligible
                if (i, norm(t), norm(a)) not in keys and i not in moved}
    got_pending = {tuple(r) for r in rr.pending_inputs_linked(spark, base).collect()}
    assert got_pending == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_secondary(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    eligible = _eligible_secondary(base)
    eligible_ids = {e[0] for e in eligible}
    transferred = {tuple(r) for r in rr.transfer_predictions(spark, base).collect()}
    moved_ids = {t[0] for t in transferred}
    pending = {tuple(r) for r in rr.pending_inputs_linked(spark, base).collect()}
    pending_ids = {p[0] for p in pending}
    logits = {r.id: r for r in _load(base, "model_logits").itertuples(index=False)}
    years = {}
    for r in _load(base, "works").itertuples(index=False):
        d = _none(r.publication_date)
        years.setdefault(r.id, set()).add(None if d is None else d.year)
    expected = set()
    for i in pending_ids:
        if i in logits:
            flags = [bool(getattr(logits[i], m)[1] > getattr(logits[i], m)[0])
                     for m in ("ai", "cyber", "nlp", "cv", "ro")]
            for y in years.get(i, {None}):
                expected.add((i, y, *flags, *flags))
    for t in transferred:
        if t[0] in eligible_ids:
            expected.add((t[0], t[13], *t[1:11]))
    for s in _load(base, "work_state").itertuples(index=False):
        if s.orig_id in pending_ids or s.orig_id in moved_ids:
            continue
        for (i, t, a, _, y) in eligible:
            if i == s.orig_id and norm(t) == norm(s.title) and norm(a) == norm(s.abstract):
                expected.add((i, y, *[bool(getattr(s, c)) for c in FLAG_COLUMNS]))
    got = {tuple(r) for r in rr.merge_secondary(spark, base).collect()}
    assert got == expected
