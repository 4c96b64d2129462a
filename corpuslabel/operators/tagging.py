"""Finding many names in many texts in one pass."""

from __future__ import annotations

import unicodedata

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslabel.functions.text import squeeze_whitespace
from corpuslabel.operators.corpus import repeated_ids, with_ids

#: Stands between fields. Squeezed text has no line end, so no name reaches over one.
APART = "\n"


def plain(field) -> Column:
    """The form in which names and texts are compared: lower case, single spaces."""
    return F.lower(squeeze_whitespace(field))


def in_word(text: str, at: int) -> bool:
    """Whether a letter, mark or digit stands at a place."""
    return 0 <= at < len(text) and unicodedata.category(text[at])[0] in "LMN"


def named_in(text: str, names: ahocorasick.Automaton) -> set[str]:
    """Ids of all names that stand in the text as whole words, also inside one another."""
    found: set[str] = set()
    for end, (length, ids) in names.iter(text):
        if not found.issuperset(ids) and not in_word(text, end + 1) and not in_word(text, end - length):
            found.update(ids)
    return found


def find_names(text: Column, names: dict[str, list[str]]) -> Column:
    """Ids of the names in a text; ``names`` maps each name to its ids. NULL gives an empty list.

    The dictionary goes to every executor, so it must fit into memory; texts may have any number."""

    @F.arrow_udf("array<string>")
    def search(texts: pa.Array) -> pa.Array:
        automaton = ahocorasick.Automaton()
        for name, ids in names.items():
            automaton.add_word(name, (len(name), ids))
        automaton.make_automaton()
        return pa.array([sorted(named_in(text or "", automaton)) for text in texts.to_pylist()], pa.list_(pa.string()))

    return search(text) if names else F.array().cast("array<string>")


def tag_works(works: DataFrame, concepts: DataFrame) -> DataFrame:
    """``(id, concept_id, listed)`` for every concept whose name stands in the title or abstract
    of a work; ``listed`` tells whether the work's own concepts have it.

    Only works whose id has several rows are shuffled: a name may stand in one of them and the
    concept be listed in another."""
    names: dict[str, list[str]] = {}
    for row in concepts.select(plain("display_name").alias("name"), "id").filter("name <> ''").orderBy("id").toLocalIterator():
        names.setdefault(row["name"], []).append(row["id"])
    text = F.concat_ws(APART, plain("title"), plain("abstract"))
    own = F.coalesce(F.transform("concepts", lambda c: c["id"]), F.array().cast("array<string>"))
    repeated = repeated_ids(works)

    def searched(how: str) -> DataFrame:
        return with_ids(works, repeated, how).select("id", find_names(text, names).alias("named"), own.alias("own"))

    single = searched("left_anti").select("id", F.explode("named").alias("concept_id"), "own").select(
        "id", "concept_id", F.coalesce(F.array_contains("own", F.col("concept_id")), F.lit(False)).alias("listed"))
    entries = F.concat(F.transform("named", lambda c: F.struct(c.alias("concept_id"), F.lit(True).alias("named"))),
                       F.transform("own", lambda c: F.struct(c.alias("concept_id"), F.lit(False).alias("named"))))
    several = (searched("left_semi").select("id", F.inline(entries)).groupBy("id", "concept_id")
               .agg(F.bool_or("named").alias("named"), F.bool_or(~F.col("named")).alias("listed"))
               .filter("named").select("id", "concept_id", "listed"))
    return single.union(several)
