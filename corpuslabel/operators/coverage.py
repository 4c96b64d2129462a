"""Choosing a few varied rows that stand for all: greedy k-centres from mergeable selections."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslabel.session import sized

#: Vectors from which one task chooses.
PART = 10_000


def farthest_first(vectors: np.ndarray, k: int) -> tuple[list[int], list[float]]:
    """Up to ``k`` places, each the farthest from those chosen before, and that distance. The first
    is the farthest from the middle; equal vectors are chosen once."""
    away = np.linalg.norm(vectors - vectors.mean(axis=0), axis=1)
    chosen, distances, near = [int(away.argmax())], [float(away.max())], np.full(len(vectors), np.inf)
    while len(chosen) < k:
        near = np.minimum(near, np.linalg.norm(vectors - vectors[chosen[-1]], axis=1))
        if near.max() <= 1e-9:
            break
        chosen.append(int(near.argmax()))
        distances.append(float(near.max()))
    return chosen, distances


def varied_rows(rows: DataFrame, k: int, id_col: str, vector_col: str) -> DataFrame:
    """``(rank, id, distance)`` of ``k`` rows chosen so that every row is near one of them.

    Each part of the rows first chooses ``k`` of its own; the chosen ones are dealt anew until
    they fit into one part, which makes the choice. After r such rounds no row is more than
    2(r + 1) times as far from its nearest choice as the farthest one is with the best choice.
    ``distance`` is that to the rows of lower rank. Rows whose vector is NULL, empty or holds NULL or no number take no part;
    vectors have one length."""
    if 2 * k > PART:
        raise ValueError(f"at most {PART // 2} rows can be chosen")
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    left = sized(rows.filter(sound).select(F.col(id_col).alias("id"), vector.alias("vector")))
    schema = f"rank int, id {left.schema['id'].dataType.simpleString()}, distance double, vector array<double>"

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id", ignore_index=True)
        places, distances = farthest_first(np.stack(part["vector"]), k)
        return pd.DataFrame({"rank": range(1, len(places) + 1), "id": part["id"][places].to_numpy(), "distance": distances,
                             "vector": part["vector"][places].to_numpy()})

    while (n := left.count()) > PART:
        # Half of a part's size on average leaves room for uneven hashing.
        part = F.pmod(F.xxhash64("id", F.lit(n)), F.lit(-(-2 * n // PART)))
        left = sized(left.groupBy(part).applyInPandas(choose, schema).select("id", "vector"))
    return left.groupBy().applyInPandas(choose, schema).drop("vector")
