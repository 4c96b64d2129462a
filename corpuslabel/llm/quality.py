"""Reject low-quality texts by thresholds that labelled documents certify.

Each rule compares one measure of a text with a cutoff. A cutoff may be used in a stratum
(a language, say) only if labelled clean documents prove, by an exact binomial bound, that
it rejects few of them, alone or together with the other rules. The error allowed is shared
by all these tests and strata, so all guarantees hold at once. Without enough labels a rule
stays off.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from math import exp, lgamma, log, log1p

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslabel.llm.common import spare_name

SPACE, SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
FIELDS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
#: Measure and cutoffs of each rule, from the loosest to the strictest.
RULES = {
    "symbols": ("n_symbols / word_chars", (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.075, 0.05, 0.03, 0.02, 0.01)),
    "repeats": ("n_repeat_words / n_words", (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1)),
    "lines": ("n_dup_lines / n_lines", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2)),
    "length": ("word_chars / n_words", (20, 16, 14, 12, 11, 10, 9)),
}


def measure(text: str | None) -> tuple[int, ...]:
    """The ``FIELDS`` of a text. Words are runs without ASCII white space; lines count if
    they have a word; repeated words lie in a window of three words found twice or more."""
    text = text or ""
    data = text.encode()
    words = data.split()
    chars = len(text) - len(data) + len(data.translate(None, SPACE))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [x for x in data.split(b"\n") if x.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        found, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated


def measures(text: str) -> Column:
    """A struct column of the ``FIELDS`` of the column named ``text``."""

    @F.arrow_udf(", ".join(f"{x} long" for x in FIELDS))
    def column(texts: pa.Array) -> pa.Array:
        rows = [measure(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(FIELDS))],
                                          list(FIELDS))

    # Else a filter on a measure would have every text measured again below it.
    return column.asNondeterministic()(F.col(text))


def chance_of_at_most(k: int, n: int, share: float) -> float:
    """The probability of ``k`` or fewer hits in ``n`` draws that each hit with ``share``;
    1 where ``k`` is no less than expected."""
    if k >= n * share:
        return 1.0
    term = exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(share) + (n - k) * log1p(-share))
    total, odds = 0.0, (1 - share) / share
    while term > total * 1e-17:
        total += term
        term *= k / (n - k + 1) * odds
        k -= 1
    return total


def _value(rule: str, measured: str) -> Column:
    top, below = RULES[rule][0].split(" / ")
    return F.col(f"{measured}.{top}") / F.nullif(F.col(f"{measured}.{below}"), F.lit(0))


def choose_cuts(counts: Counter, false_rejection: float, error: float) -> list[int]:
    """How many cutoffs of each rule, from the loosest on, one stratum may use; 0 is off.

    ``counts`` has the documents by ``(clean, first)``, where ``first`` holds for each rule
    the number of looser cutoffs that a document passes. One sequence of tests tightens all
    rules in turn and bounds what they reject together. It skips cutoffs that catch no more
    unclean documents, which leaves the test exact, as clean ones have no say in it. One
    sequence for each rule bounds its own part, in case another rule ends the first sequence
    early. Each sequence stops at its first failure and has an equal part of ``error``."""
    sizes = [len(cuts) for _, cuts in RULES.values()]
    rules = range(len(sizes))
    n, part = sum(c for (clean, _), c in counts.items() if clean), error / (len(sizes) + 1)

    def rejected(clean: bool, used: list[int]) -> int:
        return sum(c for (good, first), c in counts.items() if good == clean and any(map(int.__lt__, first, used)))

    def gain(used: list[int]) -> int:
        return rejected(False, used) - rejected(True, used)

    def only(rule: int, cuts: int) -> list[int]:
        return [cuts * (r == rule) for r in rules]

    together, apart = [0 for _ in rules], [0 for _ in rules]
    for _, rule, cuts in sorted((k / sizes[r], r, k) for r in rules for k in range(1, sizes[r] + 1)):
        if rejected(False, only(rule, cuts)) > rejected(False, only(rule, cuts - 1)):
            tighter = [cuts if r == rule else together[r] for r in rules]
            if chance_of_at_most(rejected(True, tighter), n, false_rejection) > part:
                break
            together = tighter
    for rule in rules:
        while apart[rule] < sizes[rule] and chance_of_at_most(
                rejected(True, only(rule, apart[rule] + 1)), n, false_rejection / len(sizes)) <= part:
            apart[rule] += 1
    # Looser cutoffs than those that passed reject no more, so each rule may take its best.
    return max(([max(range(most + 1), key=lambda k: gain(only(r, k))) for r, most in enumerate(passed)]
                for passed in (together, apart)), key=gain)


def choose_thresholds(labelled: DataFrame, measured: str, stratum: str, clean: str, false_rejection: float = 0.05,
                      error: float = 0.05) -> dict[str, dict[str, float]]:
    """Cutoffs by stratum and rule.

    In each stratum, at most ``false_rejection`` of clean documents are rejected by all
    rules together; the chance that this fails in any stratum is at most ``error``. Of the
    cutoffs that pass, a rule takes the one that rejects the most unclean documents beyond
    the clean ones; a rule that gains nothing stays off.

    ``labelled`` has the struct ``measured``, the string ``stratum`` and the boolean
    ``clean``. What reaches the driver are counts by stratum and combination of cutoffs."""
    first = F.array(*(F.aggregate(
        F.array(*(F.coalesce(_value(rule, measured) > cut, F.lit(False)).cast("int") for cut in cuts)),
        F.lit(len(cuts)), lambda a, b: a - b) for rule, (_, cuts) in RULES.items()))
    found: dict = defaultdict(Counter)
    for row in (labelled.select(F.col(stratum).alias("stratum"), F.col(clean).alias("clean"), first.alias("first"))
                .groupBy("stratum", "clean", "first").count().collect()):
        found[row["stratum"]][row["clean"], tuple(row["first"])] = row["count"]
    chosen = {name: choose_cuts(counts, false_rejection, error / len(found)) for name, counts in sorted(found.items())}
    return {name: {rule: float(RULES[rule][1][k - 1]) for rule, k in zip(RULES, used) if k}
            for name, used in chosen.items()}


def judge(docs: DataFrame, thresholds: dict[str, dict[str, float]], measured: str, stratum: str) -> Column:
    """A column with the names of the rules that reject a row of ``docs``; empty if none does.
    ``measured`` and ``stratum`` name its columns. A measure without a value, as in an empty
    text, and a stratum without cutoffs reject nothing."""
    failed = []
    for rule in RULES:
        cuts = {k: v[rule] for k, v in thresholds.items() if rule in v}
        if cuts:
            table = F.create_map(*(F.lit(x) for item in sorted(cuts.items()) for x in item))
            failed.append(F.when(_value(rule, measured) > F.try_element_at(table, docs[stratum]), F.lit(rule)))
    return F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")


def quality_verdicts(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     stratum_column: str = "lang", label_column: str = "quality", false_rejection: float = 0.05,
                     error: float = 0.05, fewest_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """``docs`` with a struct column ``verdict`` beside its own: the measures of the whole
    text, ``base_failed`` (under ``fewest_words`` words, or over ``most_repeated`` of them
    repeated), ``failed`` (rules that reject it) and ``kept``.

    ``labels`` has the id and a label, 1 for clean and 0 for unclean; an id with both labels,
    and nulls, are left out. Null strata form one stratum. A null text is empty. The column is
    called ``_verdict`` (and so on) if ``docs`` has a ``verdict``; it always comes last.
    Repeated rows each keep their row."""
    measured, stratum, verdict = (spare_name(docs, x) for x in ("measured", "stratum", "verdict"))
    rows = (docs.withColumn(measured, measures(text_column))
            .withColumn(stratum, F.coalesce(F.col(stratum_column).cast("string"), F.lit(""))))
    base = ((F.col(f"{measured}.n_words") < fewest_words)
            | (F.col(f"{measured}.n_repeat_words") > most_repeated * F.col(f"{measured}.n_words")))
    known = (labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).dropna()
             .groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("most")).where("label = most"))
    labelled = (rows.where(~base).select(F.col(id_column).alias("id"), F.col(measured).alias("m"), F.col(stratum).alias("s"))
                .join(known, "id").withColumn("clean", F.col("label") == 1))
    thresholds = choose_thresholds(labelled, "m", "s", "clean", false_rejection, error)
    failed = judge(rows, thresholds, measured, stratum)
    return rows.withColumn(verdict, F.struct(f"{measured}.*", base.alias("base_failed"), failed.alias("failed"),
                                             (~base & (F.size(failed) == 0)).alias("kept"))).drop(measured, stratum)
