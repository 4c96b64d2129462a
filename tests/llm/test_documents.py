"""Operators on documents: small tables with nulls, repeats and clashing columns, each
compared with a plain version of the same rule. All texts are made up for the tests."""
import os
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from corpuslabel.llm import language, packing, quality, sharding, simhash, token_files
from corpuslabel.llm.bpe import BytePairs, decode_column, encode_column, read_ranks
from corpuslabel.llm.pieces import PATTERN, TextEncoder, to_bytes
from corpuslabel.session import fresh_dir
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, row string, print int, verdict string, shard int, size int"
BASE = " ".join(f"word{i}" for i in range(300))
TEXTS = [None, "", " \n\t ", "one", "Two Words", "two words", BASE, BASE, BASE.upper(), BASE + " and one more", "x" * 50_000,
         "a, b.\nC  d\n\n e f 12,5 it's", "été \U0001F600 日本", "same line\nsame line\nsame line\nother"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "r", 1, "v", 2, 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], (None, "one", None, None, None, None, None, None)], SCHEMA)


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_match_all_pairs(docs):
    rows = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in [*enumerate(TEXTS), (None, "one")]}
    assert len(rows) == docs.count() and all(int(r.fingerprint, 16) == prints[r.doc_id] for r in rows)
    component = {i: i for i in prints if i is not None}
    for _ in prints:
        for a, b in combinations(component, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                component[a] = component[b] = min(component[a], component[b])
    component[None] = component[3]
    assert {r.doc_id: r.component_id for r in rows} == component
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))


def test_trie_finds_every_close_pair():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**48, 60, dtype=np.uint64)
    near = keys ^ (np.uint64(1) << rng.integers(0, 48, 60, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 48, 60, dtype=np.uint64))
    keys = np.unique(np.concatenate([keys, near]))
    found = {p for i, j in simhash.close_pairs(keys, np.array([0]), np.array([len(keys)]), 48, 3) for p in zip(i.tolist(), j.tolist())}
    assert found == {(i, j) for i, j in combinations(range(len(keys)), 2) if (int(keys[i]) ^ int(keys[j])).bit_count() <= 3}


def test_bpe_equals_the_tokenizer_library_and_round_trips(docs):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = read_ranks(path)
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoder = TextEncoder(BytePairs(tokens).encode)
    assert sorted(map(BytePairs(tokens).place, tokens)) == list(range(len(tokens)))
    draw = np.random.default_rng(0)
    for _ in range(3000):
        text = "".join(draw.choice(list("aaie's  \n\t.,19 é\x01<|>"), draw.integers(0, 14)))
        assert encoder.text(text) == to_bytes(library.encode_ordinary(text)), repr(text)
    rows = docs.withColumn("ids", encode_column(F.col("text"), path)).withColumn("back", decode_column(F.col("ids"), path)).collect()
    for r in rows:
        assert bytes(r.back) == (r.text or "").encode() and bytes(r.ids) == to_bytes(library.encode_ordinary(r.text or ""))


def test_token_files_round_trip_in_order(spark, docs):
    for n, high in ((0, 1), (1, 9), (129, 50_000), (5000, 2**32)):
        values = np.random.default_rng(n).integers(0, high, n, dtype=np.uint32)
        packed = token_files.pack_blocks(values)
        assert (token_files.unpack_blocks(packed) == values).all()
    assert (token_files.unpack_blocks(packed, 3, 7) == values[384:896]).all()
    encoder = token_files.tokenizer_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for table in (docs, docs.limit(0)):
        path = fresh_dir(spark, "test-token-files")
        token_files.write_token_files(table, path, encoder)
        rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
        ids = [r.doc_id for r in table.collect()]
        assert [r.id for r in rows] == sorted(ids, key=lambda x: -1 if x is None else x)
        end = 0
        for r in rows:
            assert r.start == end and bytes(r.token_ids) == encoder()("one" if r.id is None else TEXTS[r.id])
            end += len(r.token_ids) // 4


def test_shards_are_even_whole_and_gapless(docs):
    rows = sharding.shard_documents(docs, shards=3).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = "one" if r.doc_id is None else TEXTS[r.doc_id]
        assert (r.size, r.text_crc32) == (len((text or "").encode()) + 8, None if text is None else zlib.crc32(text.encode()))
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(len({r.shard for r in rows if r.text_crc32 == c}) == 1 for c in {r.text_crc32 for r in rows})
    assert max(Counter(r.shard for r in sharding.shard_documents(docs, capacity=10**9).collect())) == 0


def test_a_large_group_leaves_the_other_shards_even(spark):
    texts = ["copy" * 25] * 1000 + [f"{i:0100d}" for i in range(2000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = Counter()
    for r in sharding.shard_documents(table, shards=8).collect():
        sizes[r.shard] += r.size
    *others, copies = sorted(sizes.values())
    assert len(others) == 7 and copies == 1000 * 108
    assert others[-1] - others[0] < 0.05 * others[-1]


def test_best_fit_takes_the_tightest_shard():
    assert sharding.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    draw = np.random.default_rng(2)
    for _ in range(30):
        sizes = draw.integers(1, 50, 60).tolist()
        rooms, expected = [], []
        for size in sorted(sizes, reverse=True):
            fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
            i = min(fits)[1] if fits else len(rooms)
            rooms += [100] * (not fits)
            rooms[i] -= size
            expected.append(i)
        got = sharding.best_fit_decreasing(sorted(sizes, reverse=True), 100)
        assert got == expected


def test_bucket_boundaries_waste_the_least(docs):
    draw = np.random.default_rng(3)
    for _ in range(60):
        lengths = sorted(draw.choice(40, draw.integers(1, 8), replace=False).tolist())
        counts, buckets = draw.integers(1, 9, len(lengths)).tolist(), int(draw.integers(1, 5))
        padded = lambda bounds: sum(c * min(b for b in bounds if b >= x) for x, c in zip(lengths, counts))
        best = min(padded(b) for k in range(1, buckets + 1) for b in combinations(lengths, min(k, len(lengths))) if b[-1] == lengths[-1])
        got = packing.best_boundaries(lengths, counts, buckets)
        assert len(got) <= buckets and padded(got) == best
    rows = packing.pack_by_length(docs.withColumn("n", F.length("text")), "n", max_length=1000, buckets=4, budget=4000).collect()
    assert sum(r.length for r in rows) == sum(len(t or "") for t in TEXTS) + len(BASE) + 3
    batches = Counter((r.bucket, r.batch) for r in rows)
    assert all(n * bucket <= 4000 for (bucket, _), n in batches.items()) and len({(r.bucket, r.batch, r.place) for r in rows}) == len(rows)


def test_quality_measures_and_certified_cutoffs(spark, docs):
    assert quality.measure("a b c a b c\n\na b c\n#x") == (10, 11, 1, 3, 0, 9)
    assert quality.measure("same\nsame\n \nsame")[3:5] == (3, 2)
    for k, n, p in ((0, 200, 0.02), (3, 400, 0.02), (9, 9, 0.5)):
        exact = sum(np.prod([(n - i) / (i + 1) for i in range(j)]) * p**j * (1 - p)**(n - j) for j in range(k + 1))
        assert quality.chance_of_at_most(k, n, p) == pytest.approx(exact if k < n * p else 1)
    clean, junk = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}###" for i in range(60))
    table = spark.createDataFrame([(i, clean if i % 4 else junk, "en") for i in range(2000)], "doc_id long, text string, lang string")
    labels = table.selectExpr("doc_id", "cast(doc_id % 4 > 0 as int) as quality")
    kept = quality.quality_verdicts(table, labels).select("doc_id", "verdict.kept").collect()
    assert all(r.kept == (r.doc_id % 4 > 0) for r in kept)
    few = quality.quality_verdicts(table, labels.limit(100)).select("verdict.kept").distinct().collect()
    assert [r.kept for r in few] == [True]
    odd = quality.quality_verdicts(docs, labels)
    assert odd.columns == [*docs.columns, "_verdict"] and odd.count() == docs.count()


def test_quality_rules_turn_on_with_few_labels_in_each_language():
    clean, symbols, lines = (12, 8, 6, 7), (2, 8, 6, 7), (12, 8, 0, 7)
    choose = lambda counts: quality.choose_cuts(Counter(counts), 0.05, 0.05 / 4)
    assert choose({(True, clean): 130, (False, symbols): 20}) == [3, 0, 0, 0]
    assert choose({(True, clean): 80, (False, symbols): 20}) == [0, 0, 0, 0]
    # A rule that rejects too many clean documents does not keep the others off.
    assert choose({(True, clean): 900, (True, lines): 100, (False, (9, 8, 0, 7)): 20}) == [10, 0, 0, 0]


def test_languages_of_held_out_and_mixed_texts(spark, docs):
    words = {"aa": "tha the ing tion and of".split(), "bb": "ça que les eau une oui".split()}
    draw = np.random.default_rng(4)
    write = lambda lang, n: " ".join("".join(draw.choice(words[lang], 2)) for _ in range(n))
    rows = [(i, write(lang, 80), lang) for i in range(400) for lang in ["ab"[i % 2] * 2]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(table.where("doc_id < 300"))
    found = table.where("doc_id >= 300").withColumn("found", language.language_column("text", model)).collect()
    assert sum(r.found.language == r.lang for r in found) >= 98
    (mixed, score), *rest = model.label([write("aa", 100) + " " + write("bb", 50), None, "", "12 ... ½"])
    assert mixed == "aa" and 0.55 < score < 0.8 and rest == [("und", 0.0)] * 3
    assert language.learn_languages(table.limit(0)) is None
    assert docs.withColumn("x", language.language_column("text", model)).where("x.score between 0 and 1").count() == docs.count()


def test_the_whole_of_a_long_word_speaks_for_its_language():
    draw = np.random.default_rng(6)
    write = lambda letters: "same" * 20 + "".join(draw.choice(list(letters), 200)) + "same"
    model = language.fit([(lang, [write(lang)]) for _ in range(50) for lang in ("abc", "def")])
    assert all(model.label([write(lang)])[0][0] == lang for _ in range(20) for lang in ("abc", "def"))


def test_forward_backward_matches_all_paths():
    draw = np.random.default_rng(5)
    scores, moves = draw.random((4, 1, 3)) + 0.1, draw.random((3, 3)) + 0.1
    paths = {p: np.prod([scores[t, 0, x] for t, x in enumerate(p)]) * np.prod([moves[a, b] for a, b in zip(p, p[1:])])
             for p in np.ndindex(3, 3, 3, 3)}
    shares = language.forward_backward(scores, np.ones((4, 1), bool), moves)
    for t in range(4):
        for x in range(3):
            assert shares[t, 0, x] == pytest.approx(sum(v for p, v in paths.items() if p[t] == x) / sum(paths.values()))


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == simhash.keep_one(none).count() == 0
    assert sharding.shard_documents(none, shards=4).count() == 0
    assert packing.pack_by_length(none.withColumn("n", F.lit(1)), "n").count() == 0
    assert quality.quality_verdicts(none, none.select("doc_id", F.lit(1).alias("quality"))).count() == 0
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert none.select(decode_column(encode_column(F.col("text"), ranks), ranks)).count() == 0
    model = language.fit([("aa", ["some words"]), ("bb", ["others here"])])
    assert none.select(language.language_column("text", model)).count() == 0
