"""URL rules, revisits and vectors on small tables made up for the tests."""
import datetime as dt

import numpy as np

from corpuslabel.llm import revisits, url_filters, vectors
from corpuslabel.llm.common import connected_components


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("Example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
                                   ("b.net", "/", "allow"), ("b.net", "/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {"http://x.ORG/a?b": ("x.org", "/a", "org/", "allow"), "https://www.example.org/es/1#t": ("www.example.org", "/es/1", "example.org/es/", "block"),
             "http://example.org/en/123": ("example.org", "/en/123", "example.org/en/1", "block"), "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
             "http://a.b.net/": ("a.b.net", "/", "b.net/", "block"), "http://example.org": ("example.org", "", None, "allow"),
             "example.org/es/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
             "http://h.org?x=http://b.net/": ("h.org", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate([*cases, None])], "page_id long, url string, host string, row int")
    rows = url_filters.judge_urls(pages, rules).collect()
    assert len(rows) == len(cases) + 1
    urls = [*cases, None]
    assert all((r.host, r.path, r.rule, r.verdict) == cases[urls[r.page_id]] for r in rows)
    assert url_filters.judge_urls(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == len(urls)


def test_urls_meet_rules_on_the_short_prefix_alone(spark, capsys):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame([("org", "/", "block")], "host string, path string, verdict string")
    url_filters.judge_urls(pages, rules).explain(mode="formatted")
    keys = [x for x in capsys.readouterr().out.splitlines() if x.startswith(("Left keys", "Right keys"))]
    assert len(keys) == 2 and all(x.split()[2] == "[1]:" for x in keys)


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [(1, "http://www.a.test/x/?b=2&a=1", day(1), "response", 200, {"ETag": "v1", "Type": "html", "Date": "1"}, "d1"),
            (2, "https://a.test/x?a=1&b=2&utm_source=f#t", day(2), "revisit", 304, {"etag": "W/v1", "date": "2", "type": "no"}, None),
            (3, "http://a.test/x?a=1&b=2", day(3), "response", 200, {"etag": "v2"}, "d2"),
            (4, "http://a.test/x?a=1&b=2", day(3), "revisit", 304, {"ETag": "v1"}, None),
            (5, "http://a.test/x?a=1&b=2", day(4), "revisit", 304, {"ETag": "v1"}, None),
            (6, "http://a.test/x?a=1&b=2", day(5), "revisit", 304, None, "d2"),
            (7, "http://b.test/", day(1), "revisit", 304, {}, None), (8, None, day(9), "revisit", 304, {}, None),
            (9, "http://a.test/x?a=1&b=2", None, "revisit", 304, {}, None), (10, "http://b.test/", day(1), "response", 404, {}, None)]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, payload_digest string")
    found = {r.record_id: r for r in revisits.resolve_revisits(table).collect()}
    assert {i: (r.outcome, r.response_id) for i, r in found.items()} == {
        2: ("resolved", 1), 4: ("resolved", 1), 5: ("changed", None), 6: ("resolved", 3),
        7: ("no_response", None), 8: ("no_response", None), 9: ("no_response", None)}
    assert found[2].headers == {"etag": "W/v1", "date": "2", "type": "html"}
    assert revisits.resolve_revisits(table.limit(0)).count() == 0


def test_the_first_header_of_a_name_counts(spark):
    headers = spark.sql("select map('ETag', 'v1', 'etag', 'v2', 'Date', null) as headers")
    assert headers.select(revisits.lower_names("headers")).first()[0] == {"etag": "v1", "date": None}


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 40)
    draw = np.random.default_rng(0)
    centres = draw.standard_normal((60, 16))
    points = np.concatenate([centres, centres[:30] + 0.05 * draw.standard_normal((30, 16)), np.tile(centres[:1], (50, 1)),
                             centres[1] + 0.03 * draw.standard_normal((90, 16))])
    rows = [(i, p.tolist(), int(i % 7 == 0)) for i, p in enumerate(points)]
    bad = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [None] * 16, 0), (1003, [float("nan")] * 16, 0), (1004, points[0].tolist(), None),
           (1005, [1.0], 0), (1006, [], 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows + bad], "vec_id long, embedding array<double>, label int, node string")
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(table).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    component = np.arange(len(rows))
    for _ in rows:
        component = np.where(linked, component, 10**6).min(axis=1)
    assert sum(found[i].n_links for i in range(len(rows))) >= 0.99 * (linked.sum() - len(rows))
    assert all(found[i].n_links <= linked[i].sum() - 1 for i in range(len(rows)))
    assert np.mean([found[i].component_id == component[i] for i in range(len(rows))]) >= 0.99
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, *_ in bad)
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}
