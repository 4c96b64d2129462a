"""File and statistics reports against plain-Python versions."""

import collections
import html as htmllib
import json
import os
import re

import pandas as pd
import pytest

from corpuslabel.plans import dataset_reports as dr
from corpuslabel.plans import io_reports as io
from corpuslabel.plans import model_reports as mr
from corpuslabel.plans import text_reports as tr

import cleaned_texts as O


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_records(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    pages = pd.read_parquet(os.path.join(base, "taxonomy_pages.parquet"))
    expected = set()
    for pid, page in zip(pages.page_id, pages.html):
        for pos, block in enumerate(page.split('<div class="columns divided">')[1:]):
            heading = re.search(r"<h4>(.*?)</h4>", block, re.S).group(1)
            code = htmllib.unescape(re.sub(r"<[^>]*>", "", heading.split("<span")[0])).strip()
            span = re.search(r"<span[^>]*>(.*?)</span>", heading, re.S)
            name = htmllib.unescape(re.sub(r"<[^>]*>", "", span.group(1))).strip() if span else ""
            name = name[1:] if name.startswith("(") else name
            name = name[:-1] if name.endswith(")") else name
            col = re.search(r'<div class="column">(.*?)</div>', block, re.S)
            desc = htmllib.unescape(re.sub(r"<[^>]*>", "", col.group(1))) if col else ""
            expected.add((int(pid), pos, code, name, desc))
    got = {tuple(r) for r in io.extract_category_records(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scorer_output(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    lines = pd.read_parquet(os.path.join(base, "score_lines.parquet"))
    per_model = collections.defaultdict(list)
    bad = set()
    for shard, line in zip(lines.shard, lines.line):
        model = re.search(r"scores/([^/]+)/", shard).group(1)
        if line.strip() == "":
            continue
        try:
            obj = json.loads(line)
            if not isinstance(obj, dict):
                raise ValueError
            per_model[model].append((model, obj.get("id"), obj.get("prediction"), obj.get("probability")))
        except ValueError:
            bad.add(model)
    expected = set()
    for model, rows in per_model.items():
        ids = [r[1] for r in rows]
        if model in bad or None in ids or len(ids) != len(set(ids)):
            continue
        expected |= {(m, str(i), p, float(q)) for m, i, p, q in rows}
    got = {tuple(r) for r in io.load_scorer_output(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_pool_texts_and_profile_skew(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    works = pd.read_parquet(os.path.join(base, "works.parquet"))
    texts = {}
    for i, t, a in zip(works.id, works.title, works.abstract):
        texts.setdefault(i, set()).add(O.clean_train((_none(t) or "") + ". " + (_none(a) or "")))
    pool = dr.weak_negative_pool(spark, base).collect()
    frame = {r.id for r in dr.negative_frame(spark, base).collect()}
    assert len(pool) == 20 and len({r.id for r in pool}) == 20
    assert all(r.id in frame and r.text in texts[r.id] for r in pool)
    diff = {r.source: (r.n_texts, r.n_differ) for r in tr.clean_profile_diff(spark, base).collect()}
    for source, table, column in (("merged_papers", "merged_papers", "abstract_english"),
                                  ("works", "works", "abstract"), ("preprints", "preprints", "abstract")):
        values = [v for v in pd.read_parquet(os.path.join(base, f"{table}.parquet"))[column] if _none(v) is not None]
        assert diff[source] == (len(values), sum(O.clean_train(v) != O.clean_serve(v) for v in values))


def test_length_share_is_exact(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = {r.corpus: r for r in mr.text_length_quantiles(spark, base).collect()}
    from corpuslabel.plans import refresh_reports as rr
    lengths = [0 if r.text == "" else len(r.text.split(" ")) for r in rr.eligible_primary(spark, base).collect()]
    assert rows["primary"].share_over_512 == sum(n > 512 for n in lengths) / len(lengths)
    ordered = sorted(lengths)
    rank = ordered.index(rows["primary"].q50)
    assert abs(rank - 0.5 * len(ordered)) <= 0.01 * len(ordered) + ordered.count(rows["primary"].q50)
