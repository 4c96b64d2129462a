"""Revisits, URL rules, text measures and token ids against plain versions of the same rules, and
the whole pipeline on a small folder. All rows are made up for the tests."""
import datetime as dt
import os
import random

import numpy as np
import pytest

import corpus_pipeline
from corpuslabel.llm import quality, revisits, token_files, url_filters
from corpuslabel.session import fresh_dir

CAPTURES = "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, payload_digest string"


@pytest.fixture
def many_partitions(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def test_revisits_of_a_busy_url_over_many_partitions(spark, many_partitions):
    draw, start, rows = random.Random(0), dt.datetime(2024, 1, 1), []
    for i in range(4000):
        url = "hot.test/" if draw.random() < 0.5 else f"{draw.randrange(300)}.test/"
        response = draw.random() < 0.02
        rows.append((i, url, start + dt.timedelta(minutes=draw.randrange(2000)), "response" if response else "revisit",
                     draw.choice([200, 200, 500]) if response else 304, {"etag": draw.choice("ab")} if draw.random() < 0.8 else {}, None))
    responses = {}
    for r in rows:
        if r[4] == 200:
            responses.setdefault(r[1], []).append((r[2], r[0], r[5].get("etag")))
    expected = {}
    for record, url, at, kind, _, headers, _ in rows:
        if kind == "revisit":
            earlier = [x for x in responses.get(url, []) if x[0] < at]
            last = max(earlier, key=lambda x: x[:2]) if earlier else None
            same = last and headers.get("etag", last[2]) == last[2]
            expected[record] = ("resolved", last[1]) if same else ("changed" if last else "no_response", None)
    found = revisits.resolve_revisits(spark.createDataFrame(rows, CAPTURES)).collect()
    assert {r.record_id: (r.outcome, r.response_id) for r in found} == expected and len(found) == len(expected)


def plain_verdict(url, rules, otherwise="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h), len(p), f"{h}{p}", verdict) for h, p, verdict in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, otherwise)))


def test_url_verdicts_match_a_trial_of_every_rule(spark):
    rules = [("a.b", "/", "allow"), ("b", "/x", "block"), ("x.a.b", "/x/", "block"), ("b", "/x/y", "allow"), ("c", "/", "block")]
    draw = random.Random(1)
    urls = ["".join(draw.choice(["http://", "a.", "x.", "b", "B", "c", ".", "/", "/x", "/x/", "y", "?", "#", "://", "é"]) for _ in range(draw.randint(0, 9))) for _ in range(4000)]
    urls += ["http://" + u for u in urls]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filters.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    wrong = [(urls[r.page_id], tuple(r)) for r in found if (r.host, r.path, r.rule, r.verdict) != plain_verdict(urls[r.page_id], rules)]
    assert wrong == [] and len(found) == len(urls)


def plain_measures(text):
    words = text.translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_dup_lines": sum(x in lines[:i] for i, x in enumerate(lines)), "n_repeat_words": len(repeated)}


def test_measures_match_a_plain_count(spark):
    draw = random.Random(2)
    texts = ["".join(draw.choice(["a", "b", "é", " ", " ", "\n", "\t", "#", "<", "\x0b", "\xa0", "\U0001F600"]) for _ in range(draw.randint(0, 60))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in quality.quality_verdicts(docs, labels).select("doc_id", "verdict.*").collect():
        expected = plain_measures(texts[r.doc_id])
        assert {name: r[name] for name in expected} == expected, repr(texts[r.doc_id])


def test_token_ids_equal_those_of_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, encode = Tokenizer.from_file(path), token_files.tokenizer_encoder(path)()
    library.encode_special_tokens = True
    draw = random.Random(3)
    texts = ["".join(draw.choice(["word", "it's", "'ll", " ", "  ", "\n", "1", "é", "日本", ".", "<|endoftext|>", "\x01", " "]) for _ in range(draw.randint(0, 20)))
             for _ in range(3000)]
    for text, encoded in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encode(text), np.uint32).tolist() == [*encoded.ids, 0], repr(text)


def test_pipeline_keeps_clean_documents_once(spark):
    draw = random.Random(4)
    words = {"en": "the and of that with from this have been which".split(), "fr": "les des que dans pour avec sont mais nous cette".split()}
    write = lambda lang: " ".join(draw.choice(words[lang]) + str(draw.randrange(10**6)) * (draw.random() < 0.3) for _ in range(120))
    clean = [(i, write("en" if i % 2 else "fr"), "en" if i % 2 else "fr", "s", 1) for i in range(400)]
    copies = [(1000 + i, clean[i][1], clean[i][2], "s", 1) for i in range(50)] * 2
    # Nothing to read, no letters, and one line over and over.
    junk = [(2000, None, None, None, None), (2001, "", "en", "s", 0), (2002, " ".join(str(i) * 3 for i in range(90)), None, "s", 1), (2003, "the same line\n" * 90, "en", "s", 1)]
    folder = fresh_dir(spark, "test-pipeline")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(clean + copies + junk, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 400, 3)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(400))
    assert len({(r.bucket, r.batch, r.place) for r in rows}) == 400 and all(r.length <= r.bucket for r in rows)

    empty = fresh_dir(spark, "test-pipeline")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
