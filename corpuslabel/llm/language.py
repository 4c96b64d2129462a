"""Language identification by a linear-chain conditional random field over words.

Every word has features of its beginning, its end, its letter trigrams and a lexicon of
words typical of one language. Learned transitions tie neighbours together, so a short
word follows the language around it while a text may still switch. The forward-backward
algorithm gives each word's probability for each language; a document has the language
with the largest mean.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslabel.llm.pieces import warm

HASHED = 1 << 16
#: Words in a chain. A longer text is a row of chains, and each of its words is labelled.
CHAIN = 64
#: Features of a word besides its trigrams, and trigrams that count in full. In scripts without
#: spaces a word can be a whole sentence; its trigrams share the weight of this many.
OTHERS, TRIGRAMS = 6, 62
#: Words whose scores a worker remembers; letters of text labelled at once.
REMEMBERED, LETTERS = 500_000, 1 << 20
find_words = re.compile(r"[^\W\d_]+").findall


def features(word: str, lexicon: dict[str, int]) -> list[int]:
    """Hashed features of a lower-case word; the kind of a feature starts its checksum."""
    data = word.encode()
    whole = b"<%b>" % data
    return [crc32(data[:2], 1) % HASHED, crc32(data[:4], 2) % HASHED, crc32(data[-1:], 3) % HASHED,
            crc32(data[-2:], 4) % HASHED, crc32(data[-4:], 5) % HASHED, (lexicon.get(word, -1) + 7919) % HASHED,
            *[crc32(whole[i:i + 3]) % HASHED for i in range(len(whole) - 2)]]


def feature_shares(sizes: np.ndarray) -> np.ndarray:
    """How much each feature counts, for words with ``sizes`` features one after the other."""
    shares = np.repeat(np.minimum(1, TRIGRAMS / (sizes - OTHERS)).astype(np.float32), sizes)
    shares[(np.cumsum(sizes) - sizes)[:, None] + np.arange(OTHERS)] = 1
    return shares


def summed(words: list[str], weights: np.ndarray, lexicon: dict[str, int]) -> np.ndarray:
    """The weights of each word's features added up."""
    names = [features(w, lexicon) for w in words]
    sizes = np.array([len(x) for x in names])
    own = weights[np.fromiter(chain.from_iterable(names), int)] * feature_shares(sizes)[:, None]
    return np.add.reduceat(own, np.cumsum(sizes) - sizes)


def positive(scores: np.ndarray) -> np.ndarray:
    """Exponentials, scaled so that the largest of each row is 1."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))


def forward_backward(scores: np.ndarray, real: np.ndarray, moves: np.ndarray,
                     expected: np.ndarray | None = None) -> np.ndarray:
    """Probabilities of each label at each place.

    ``scores`` (places, chains, labels) are exponentials, as ``moves`` (from, to); ``real``
    (places, chains) is false behind a chain's end. The expected number of each move is
    added to ``expected``, if given."""
    ahead, behind = np.empty_like(scores), np.ones_like(scores)
    ahead[0] = scores[0]
    for t in range(1, len(scores)):
        np.matmul(ahead[t - 1], moves, out=ahead[t])
        ahead[t] *= scores[t]
        ahead[t] /= ahead[t].sum(-1, keepdims=True)
    for t in range(len(scores) - 2, -1, -1):
        into = scores[t + 1] * behind[t + 1]
        x = into @ moves.T
        behind[t] = np.where(real[t + 1][:, None], x / x.sum(-1, keepdims=True), 1)
        if expected is not None:
            weight = real[t + 1] / (ahead[t] * x).sum(-1)
            expected += moves * ((ahead[t] * weight[:, None]).T @ into)
    ahead *= behind
    ahead /= ahead.sum(-1, keepdims=True)
    return ahead


def chains(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (step, chain) in the concatenated texts, and which of them are real."""
    starts = np.r_[0, np.cumsum(lengths)]
    first = np.concatenate([np.arange(a, b, CHAIN) for a, b in zip(starts, starts[1:])] or [np.empty(0, int)]).astype(int)
    ends = np.repeat(starts[1:], -(-lengths // CHAIN))
    at = first + np.arange(CHAIN)[:, None]
    return np.minimum(at, max(0, starts[-1] - 1)), at < ends


class _Rows(dict):
    """Numbers words as they come. 0 is for those without a letter, whatever they are."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        row = 0
        if any(map(str.isalpha, word)):
            self.new.append(word)
            row = len(self.new)
        self[word] = row
        return row


@dataclass
class LanguageModel:
    """Weights of a fitted model."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    lexicon: dict[str, int]

    def label(self, texts: list[str | None], memory: dict | None = None) -> list[tuple[str, float]]:
        """Language and mean probability of each text; ``und`` and 0 without any letter.
        ``memory`` keeps the scores of words from one call to the next."""
        memory = {} if memory is None else memory
        if len(memory.get("rows", ())) > REMEMBERED or not memory:
            memory |= {"rows": _Rows(), "scores": np.ones((1, len(self.languages)), np.float32), "filled": 1}
        row = memory["rows"].__getitem__
        rows = [np.array(list(map(row, find_words((t or "").lower()))), np.int64) for t in texts]
        rows = [r if r.all() else r[r > 0] for r in rows]
        lengths = np.array([len(r) for r in rows], int)
        if not lengths.any():
            return [("und", 0.0)] * len(texts)
        words, filled = memory["rows"].new, memory["filled"]
        if len(words) >= filled:
            if len(words) >= len(memory["scores"]):
                grown = np.empty((2 * len(words) + 1, len(self.languages)), np.float32)
                grown[:filled] = memory["scores"][:filled]
                memory["scores"] = grown
            memory["scores"][filled:len(words) + 1] = positive(summed(words[filled - 1:], self.weights, self.lexicon))
            memory["filled"] = len(words) + 1
        own = np.concatenate(rows)
        at, real = chains(lengths)
        shares = forward_backward(memory["scores"][own[at]], real, np.exp(self.moves).astype(np.float32))
        by_word = np.empty((len(own), len(self.languages)))
        by_word[at[real]] = shares[real]
        some = lengths > 0
        mean = np.add.reduceat(by_word, (np.cumsum(lengths) - lengths)[some]) / lengths[some][:, None]
        found = zip(mean.argmax(axis=1).tolist(), np.clip(mean.max(axis=1), 0, 1).tolist())
        return [(self.languages[(best := next(found))[0]], best[1]) if n else ("und", 0.0) for n in lengths]


def fit(windows: list[tuple[str, list[str]]], rounds: int = 40, rate: float = 0.1, decay: float = 1e-4) -> LanguageModel:
    """Fit a model on windows of lower-case words, each with its language.

    Every other pair of windows is spliced in the middle, so transitions are learned from
    texts that switch as well as from texts that do not."""
    languages = sorted({language for language, _ in windows})
    number = {x: i for i, x in enumerate(languages)}
    seen: dict = defaultdict(Counter)
    for language, words in windows:
        for word in set(words):
            seen[word][number[language]] += 1
    lexicon = {w: c.most_common(1)[0][0] for w, c in seen.items() if c.total() >= 3 and max(c.values()) >= 0.8 * c.total()}
    order = np.random.default_rng(0).permutation(len(windows)).tolist()
    texts = [[(number[windows[i][0]], w) for w in windows[i][1][:CHAIN]] for i in order]
    for i in range(0, len(texts) - 1, 4):
        a, b = texts[i], texts[i + 1]
        texts[i], texts[i + 1] = a[:len(a) // 2] + b[len(b) // 2:], b[:len(b) // 2] + a[len(a) // 2:]
    texts = [t for t in texts if t]
    flat = [pair for t in texts for pair in t]
    words, own = np.unique([w for _, w in flat], return_inverse=True)
    names = [features(w, lexicon) for w in words.tolist()]
    sizes = np.array([len(x) for x in names])
    ids, starts, counted = np.concatenate(names), np.r_[0, np.cumsum(sizes)[:-1]], feature_shares(sizes)
    truth = np.eye(len(languages))[[label for label, _ in flat]]
    at, real = chains(np.array([len(t) for t in texts]))
    follows = real[1:]
    seen_moves = np.einsum("na,nb->ab", truth[at[:-1][follows]], truth[at[1:][follows]])
    values = [np.zeros((HASHED, len(languages))), np.zeros((len(languages),) * 2)]
    means, squares = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, rounds + 1):
        raw = np.add.reduceat(values[0][ids] * counted[:, None], starts)[own]
        moved = np.zeros_like(values[1])
        shares = forward_backward(positive(raw)[at], real, np.exp(values[1]), moved)
        wrong = np.zeros_like(truth)
        wrong[at[real]] = shares[real]
        wrong -= truth
        by_word = [np.bincount(own, x, len(words)) for x in wrong.T]
        slopes = [np.stack([np.bincount(ids, np.repeat(x, sizes) * counted, HASHED) for x in by_word], 1), moved - seen_moves]
        for value, slope, mean, square in zip(values, slopes, means, squares):
            slope = slope / len(flat) + decay * value
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LanguageModel(languages, values[0].astype(np.float32), values[1], lexicon)


def learn_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id",
                    documents: int = 600, window: int = 48) -> LanguageModel | None:
    """Fit a model on labelled documents: a window of ``window`` words, somewhere in the text,
    from each of about ``documents`` documents per language. Documents are drawn by a hash of
    id and text. Null texts and languages are left out; None if nothing is left."""
    known = docs.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("language"),
                        F.xxhash64(id_column, text_column).alias("draw")).where("text is not null and language is not null")
    counts = {x["language"]: x["count"] for x in known.groupBy("language").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, documents / n))))
    drawn = known.where(F.pmod("draw", F.lit(1 << 30)) < F.element_at(share, F.col("language")) * (1 << 30))
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != "")
    start = F.pmod(F.xxhash64("draw"), F.greatest(F.size("words") - window, F.lit(0)) + 1).cast("int") + 1
    rows = (drawn.withColumn("words", words).where("size(words) > 0")
            .select("language", "draw", F.slice("words", start, window).alias("words"))
            .limit(2 * documents * len(counts)).collect())
    windows = [(x["language"], x["words"]) for x in sorted(rows, key=lambda x: (x["language"], x["draw"]))]
    return fit(windows) if windows else None


def language_column(text: str, model: LanguageModel | None) -> Column:
    """A struct column of ``language`` and ``score`` (0 to 1) for the whole texts of the column
    named ``text``. Null, empty and letterless texts, and all without a model, are ``und``."""

    mark = uuid4().hex

    @F.arrow_udf("language string, score double")
    def column(texts: pa.Array) -> pa.Array:
        memory = warm(("language", mark), dict)
        found, batch, size = [], [], 0
        for text in texts:
            batch.append(text.as_py())
            size += len(batch[-1] or "")
            if size >= LETTERS:
                found += model.label(batch, memory)
                batch, size = [], 0
        found += model.label(batch, memory)
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], ["language", "score"])

    if model is None:
        return F.struct(F.lit("und").alias("language"), F.lit(0.0).alias("score"))
    return column.asNondeterministic()(F.col(text))
