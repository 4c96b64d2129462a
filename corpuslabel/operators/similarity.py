"""Joining texts that share most of their words.

Two sets of words with a high similarity must share one of their rarest words. So each set
is found by its few rarest words alone, and only sets of fitting sizes that meet there are
compared: first by short sketches, which rule out nearly all others, then word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslabel.session import sized

#: Counters for the frequency of words. Words that share one are sorted as if equally
#: frequent, which costs some speed and no results.
COUNTERS = 1 << 20

#: Numbers of 64 bits in a sketch. More of them tell long texts apart better and take more room.
SKETCH = 2

#: Leading binary digits of a size by which sets meet. With more of them fewer sets are compared,
#: but those of one side are entered, with their sketches, for more classes.
SIZE_DIGITS = 2


def word_set(text) -> Column:
    """The distinct non-empty pieces of a text between spaces."""
    return F.array_distinct(F.filter(F.split(text, " "), lambda word: word != ""))


def rarest_first(sets: DataFrame, words: str = "words") -> DataFrame:
    """Sort the words of every set by how many sets have them, then by name.

    The counters fit into 8 MB whatever the size of the data, so every executor has them."""
    counter = F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(COUNTERS)).cast("int"))
    counts = np.zeros(COUNTERS, np.int64)
    for place, n in sets.select(F.explode(counter).alias("place")).groupBy("place").count().toLocalIterator():
        counts[place] = n
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    @F.arrow_udf("array<long>")
    def frequency(places: pa.Array) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shared.value[places.flatten().to_numpy(zero_copy_only=False)]))

    by_frequency = F.sort_array(F.arrays_zip(frequency(counter).alias("n"), F.col(words).alias("word")))
    return sets.withColumn(words, F.transform(by_frequency, lambda x: x["word"]))


def sketch(words: str = "words") -> list[Column]:
    """Bits ``bits0``, ``bits1``, ... of a set: every word flips one of them. So two sets differ
    in no more bits than in words."""
    place = F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(64 * SKETCH)).cast("int"))

    def flipped(part: int) -> Column:
        own = F.filter(place, lambda at: F.floor(at / 64) == part)
        return F.aggregate(own, F.lit(0).cast("long"), lambda bits, at: bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), at - 64 * part)))

    return [flipped(part).alias(f"bits{part}") for part in range(SKETCH)]


def size_class(n: Column, digits: int = 4) -> Column:
    """The smallest size that is put together with size ``n``: its leading binary digits."""
    unit = F.call_function("shiftleft", F.lit(1), F.greatest(F.length(F.bin(n)) - digits, F.lit(0)))
    return (n - n % unit).cast("int")


def entries(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The left and the right sets with their sketches, once for each of their rarest words. Any two
    that have ``percent`` of the words of either in both meet under one ``key`` at least."""
    ranked = rarest_first(sets.select("number", "is_left", F.size("words").alias("n"), *sketch(), "words"))
    least, most = F.ceil(F.col("n") * percent / 100).cast("int"), F.floor(F.col("n") * 100 / percent).cast("int")

    def entered(side: DataFrame, common: Column, name: str) -> DataFrame:
        """The rarest words, of which one at least is in any set that shares ``common`` words."""
        searched = F.slice("words", F.lit(1), (F.col("n") - common + 1).cast("int"))
        bits = [f"bits{part}" for part in range(SKETCH)]
        found = side.select("number", "n", "class", *bits, F.posexplode(searched).alias("at", "word"))
        # Words that share a short key cost a few comparisons; a long one would be stored with every entry.
        return found.select(F.hash("word", "class").alias("key"), F.col("number").alias(name), F.col("n").alias(f"{name}_n"),
                            (F.col("n") - F.col("at")).alias(f"{name}_rest"), *[F.col(b).alias(f"{name}_{b}") for b in bits])

    left = entered(ranked.filter("is_left").withColumn("class", size_class(F.col("n"), SIZE_DIGITS)), least, "left")
    # The other side is entered for each class of sizes that can match, with as few words as those sizes allow.
    classes = F.array_distinct(F.transform(F.sequence(least, most), lambda n: size_class(n, SIZE_DIGITS)))
    fitting = ranked.filter("not is_left").select("*", F.explode(classes).alias("class"))
    return left, entered(fitting, F.ceil((F.col("n") + F.greatest("class", least)) * percent / (100 + percent)), "right")


def similar_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Every ``(left, right)``, numbers of two sets that may have at least ``percent`` of the words
    of either in both. All that do are found; of the others, the sketches leave hardly any.

    ``sets`` has ``number``, ``is_left`` and ``words`` without repeats, at least one. Equal sets within a
    side should be merged first, since each is compared with all its matches."""
    left, right = entries(sets, percent)
    both = F.col("left_n") + F.col("right_n")
    # From their first common word on, two sets can share no more than what is left of either.
    possible = F.least("left_rest", "right_rest") * (100 + percent) >= both * percent
    differing = sum(F.bit_count(F.col(f"left_bits{part}").bitwiseXOR(F.col(f"right_bits{part}"))) for part in range(SKETCH))
    close = differing * (100 + percent) <= both * (100 - percent)
    # The entries are many times larger than the stored sets, from which Spark would judge whether to broadcast them.
    return left.join(right.hint("merge"), "key").filter(possible & close).select("left", "right").distinct()


def best_matches(records: DataFrame, targets: DataFrame, percent: int = 80) -> DataFrame:
    """``(id, target_id, similarity)``: for every id of ``records`` the most similar of
    ``targets``, of equal ones the smallest id. Ids without a match have no row.

    Both have ``id`` and ``words``, which contain no spaces. Rows with the same words are compared once, and of targets
    with the same words only the smallest id can be the best. An id may have several rows."""
    key = F.unhex(F.sha2(F.array_join(F.array_sort("words"), " "), 256))
    rows = sized(records.select(F.lit(True).alias("is_left"), "id", "words").union(targets.select(F.lit(False), "id", "words"))
                 .filter(F.size("words") > 0).select(F.monotonically_increasing_id().alias("number"), "is_left", "id", key.alias("set"), "words"))
    several = sized(rows.groupBy("is_left", "set").agg(F.count("*").alias("n"), F.min(F.struct("id", "number")).alias("first"))
                    .filter("n > 1").select("is_left", "set", "first.number"))
    # Few rows are copies, so the others need not be moved with their words.
    copies = sized(rows.alias("row").join(several.alias("first"), ["is_left", "set"])
                   .filter("row.number != first.number").select("row.number"))
    pairs = sized(similar_sets(rows.join(copies, "number", "left_anti"), percent))

    # Only texts that are in a pair are moved, each as one string, which takes less room than an array.
    text = F.array_join("words", " ")
    left = rows.filter("is_left").select(F.col("number").alias("left"), "set", text.alias("left_text"))
    right = (rows.filter("not is_left").select(F.col("number").alias("right"), F.col("id").alias("target_id"), text.alias("right_text"))
             .join(pairs.select("right"), "right", "left_semi"))
    left_words, right_words = F.split("left_text", " "), F.split("right_text", " ")
    common = F.size(F.array_intersect(left_words, right_words))
    compared = (pairs.join(left, "left").join(right, "right")
                .select("set", "target_id", common.alias("common"), (F.size(left_words) + F.size(right_words) - common).alias("either"))
                .filter(F.col("common") * 100 >= F.col("either") * percent))
    match = F.struct((-F.col("common") / F.col("either")).alias("distance"), "target_id")
    best = sized(compared.groupBy("set").agg(F.min(match).alias("match")))
    return (rows.filter("is_left").select("id", "set").join(best, "set").groupBy("id").agg(F.min("match").alias("match"))
            .select("id", "match.target_id", (-F.col("match.distance")).alias("similarity")))
