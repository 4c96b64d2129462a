"""Witnesses, hard negatives and personal data, each against a plain version of the same rule.
All rows, addresses and numbers are made up for the tests."""
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpuslabel.llm import manifest, negatives, personal_data


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("n", [1, 2, 8, 9, 64, 65, 512])
def test_appended_leaves_lead_to_the_root(n):
    leaves = [digest(str(i)).encode() for i in range(n)]
    steps, top = manifest.append_all(leaves, False)
    assert top.decode() == plain_root([x.decode() for x in leaves])
    for leaf, own in zip(leaves, steps):
        node = leaf.decode()
        for place, siblings in own:
            others = [siblings[i:i + 32].hex() for i in range(0, len(siblings), 32)]
            node = digest(*others[:place], node, *others[place:])
        assert node.encode() == top


def test_witnesses_prove_rows_and_expose_changes(spark):
    rows = [(i % 1400, "a" if i < 1300 else "é" if i % 2 else None, f"Text {i % 7}", 1) for i in range(1500)] + [(None, "b", None, 2)]
    table = spark.createDataFrame(rows, "n long, kind string, text string, tree int")
    leaf = manifest.leaf_digest(F.col("n"), F.col("text"))
    found = manifest.witnesses(table, "n", "kind", leaf, F.lower("text").alias("node"))
    found = found.withColumn("folded", manifest.fold("leaf", "steps")).withColumn(
        "changed", manifest.leaf_digest(F.col("n"), F.col("node"))).withColumn("other", manifest.fold("changed", "steps")).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for n, kind, text, _ in rows:
        groups.setdefault(kind, []).append((-1 if n is None else n, digest(field(n), field(text))))
    subroots = {kind: plain_root([x for _, x in sorted(leaves)]) for kind, leaves in groups.items()}
    root = plain_root([subroots[kind] for kind in (None, "a", "b", "é")])
    assert len(found) == len(rows)
    assert sorted((-1 if r.n is None else r.n, r.leaf) for r in found) == sorted(x for leaves in groups.values() for x in leaves)
    assert all(r.subroot == subroots[r.kind] and r.root == r.folded == root for r in found)
    assert all((r.other == root) == (r.node is None) for r in found)
    assert manifest.witnesses(table.limit(0), "n", "kind", leaf).count() == 0


def plain_negatives(rows):
    sound = [(i, np.floor(np.array(v, float) * 256), label) for i, v, label, *_ in rows
             if None not in (i, v, label) and v and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for n, (anchor, vector, label) in enumerate(sound):
        if anchor % 10 == 0:
            scored = sorted((-int(v @ vector), i, own == label) for m, (i, v, own) in enumerate(sound) if m != n and len(v) == len(vector))
            for high, positive, _ in [x for x in scored if x[2]][:5]:
                below = [(i, s) for s, i, same in scored if not same and 80 * -high <= 100 * -s <= 100 * -high][:5]
                found += [(anchor, positive, rank, i, -high, -s) for rank, (i, s) in enumerate(below, 1)]
    return sorted(found)


@pytest.mark.parametrize("numbers", [1 << 22, 700])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, numbers):
    monkeypatch.setattr(negatives, "NUMBERS", numbers)
    draw = np.random.default_rng(0)
    centres = draw.standard_normal((4, 12))
    rows = [(i, (centres[i % 4] + draw.standard_normal(12) * (0.1 + i % 3)).tolist(), int(draw.integers(3)), "x") for i in range(300)]
    rows += [rows[0], rows[1], (400, rows[3][1], 1, "x"), (410, [0.0] * 12, 1, "x"), (420, None, 1, "x"), (430, [], 1, "x"), (440, rows[0][1], None, "x"),
             (450, [float("nan")] * 12, 1, "x"), (460, [None] * 12, 1, "x"), (470, [1.0], 1, "x"), (471, [2.0], 1, "x"), (472, [1.9], 2, "x"), (None, rows[0][1], 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, row string")
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_index_leaves_out_dimensions_and_loses_no_score():
    draw = np.random.default_rng(1)
    vectors, queries = draw.integers(-200, 300, (500, 24)).astype(float), draw.integers(-200, 300, (20, 24)).astype(float)
    index = negatives.SuffixIndex(vectors, 0.8 * np.linalg.norm(vectors, axis=1).max())
    assert (index.postings == 0).mean() > 0.3
    least = 0.8 * np.linalg.norm(vectors, axis=1).max() * np.linalg.norm(queries, axis=1)
    for i, found, scores in index.search(queries, least):
        exact = vectors @ queries[i]
        assert sorted(found) == np.flatnonzero(exact >= least[i]).tolist() and (scores == exact[found]).all()


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def valid(kind, span):
        digits = re.sub("[^0-9]", "", span)
        doubled = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in span.split(".")),
                "card": 12 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    spans = [(m.start(), list(PATTERNS).index(kind), f"{kind}:{m.start()}:{m.end()}")
             for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]
    return ",".join(x for *_, x in sorted(spans))


def test_anchored_spans_match_a_search_from_every_place():
    anchors, draw = personal_data.make_automaton(), np.random.default_rng(2)
    parts = [*"1234 .@+-()aZé_%0İ", "4111 1111", "11 11", "1111", "255.", "1.", "+49", "a.b", "4111-1111-1111-1111", "256", "x@y.z"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts, draw.integers(0, 25)))
        base = [s for s in personal_data.find_spans(text, anchors) if s[0] in personal_data.BASE]
        assert personal_data.listed(base) == plain_spans(text), repr(text)


def test_accounts_and_logins(spark):
    cases = {"IBAN: DE89 3704 0044 0532 0130 00 AND MORE": "account:6:33", "iban DE88370400440532013000": "",
             "Account no. 12345-678.": "account:12:21", "an account of 12 pages": "", "see ftp://me:word@files.test/x now": "url:4:30,email:13:28",
             "http://files.test/a@b": "", None: "", "": "", "1" * 100_000 + " a@b.test": "email:100001:100009",
             "é\U0001F600 a@b.test": "email:3:11"}
    table = spark.createDataFrame([(i, text) for i, text in enumerate(cases)], "spans int, text string")
    found = {r.spans: r.found for r in table.withColumn("found", personal_data.personal_data("text")).collect()}
    assert [found[i].spans for i in range(len(cases))] == list(cases.values())
    assert found[0].n_account == 1 and found[0].base == "" and found[8].n_email == 1
    assert personal_data.mask("to a@b.test, now", "email:3:11") == "to <email>, now"
    assert table.limit(0).select(personal_data.personal_data("text")).count() == 0
