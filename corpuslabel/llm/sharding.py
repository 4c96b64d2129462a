"""Deal documents into shards of near-equal bytes by best-fit-decreasing packing.

Documents with one text form a group that stays together. Groups are sorted by size
and each enters the shard with the least room that still takes it; a balanced tree
over the room left finds that shard. Groups too small to matter one by one are first
bundled by hash, so what the packing sees is bounded by the number of shards and not
by the number of documents.
"""

from __future__ import annotations

import random
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslabel.llm.common import gapless_index, stored

#: Groups over 1/FINE of a shard are packed one by one; smaller ones in FINE bundles a shard.
FINE = 128


class RoomTree:
    """Shards ordered by the room left, in a tree that random priorities keep balanced."""

    def __init__(self):
        self._root, self._draw = None, random.Random(0)

    def add(self, room: int, shard: int) -> None:
        less, more = self._split(self._root, (room, shard))
        self._root = self._merge(self._merge(less, [(room, shard), self._draw.random(), None, None]), more)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return ``(room, shard)`` with the least room of at least ``size``."""
        less, more = self._split(self._root, (size, -1))
        if more is None:
            self._root = less
            return None
        least = more
        while least[2]:
            least = least[2]
        _, rest = self._split(more, (least[0][0], least[0][1] + 1))
        self._root = self._merge(less, rest)
        return least[0]

    def _split(self, node, key):
        """The part below ``key`` and the part from it on."""
        if node is None:
            return None, None
        own, order, left, right = node
        if own < key:
            less, more = self._split(right, key)
            return [own, order, left, less], more
        less, more = self._split(left, key)
        return less, [own, order, more, right]

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            return [a[0], a[1], a[2], self._merge(a[3], b)]
        return [b[0], b[1], self._merge(a, b[2]), b[3]]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each item; a shard holds ``capacity``, or one larger item alone."""
    rooms, shard_of, opened = RoomTree(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, shard = rooms.take(sizes[i]) or (max(capacity, sizes[i]), opened)
        opened += shard == opened
        shard_of[i] = shard
        rooms.add(room - sizes[i], shard)
    return shard_of


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """Pack into at most ``shards`` shards of near-equal size.

    An item larger than the mean of the shards still free has a shard of its own, so its
    size does not set the capacity of the others. These get the smallest capacity found."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    alone, rest = 0, sum(sizes)
    while alone < len(order) and sizes[order[alone]] * (shards - alone) > rest:
        rest -= sizes[order[alone]]
        alone += 1
    others = sorted(order[alone:])
    shard_of = dict(zip(order[:alone], range(alone)))
    packed = _pack_evenly([sizes[i] for i in others], shards - alone)
    shard_of |= {i: alone + shard for i, shard in zip(others, packed)}
    return [shard_of[i] for i in range(len(sizes))]


def _pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """The packing into at most ``shards`` shards with the smallest capacity found."""
    low = max([ceil(sum(sizes) / shards), *sizes, 1])
    step, best = max(1, low // 4096), None
    while best is None:
        packed = best_fit_decreasing(sizes, low)
        if max(packed, default=0) < shards:
            best = packed
        else:
            low, step = low + step, step * 2
    high = low
    low = high - step // 2
    while high - low > max(1, high // 16384):
        middle = (low + high) // 2
        packed = best_fit_decreasing(sizes, middle)
        if max(packed, default=0) < shards:
            best, high = packed, middle
        else:
            low = middle
    return best


def shard_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None,
                    id_column: str = "doc_id", text_column: str = "text", overhead: int = 8) -> DataFrame:
    """One row per document: id, ``size`` (UTF-8 bytes of the text plus ``overhead``),
    ``text_crc32`` (null for a null text), ``shard`` and ``slot``, its gapless position in
    the shard.

    Give either ``shards``, and their sizes come out near equal, or ``capacity`` in bytes,
    and as few shards as the packing finds are opened. Documents with one text share a
    shard, null texts too; a group larger than a shard's capacity has a shard of its own.
    Repeated rows each keep their row. Other columns are neither read nor returned."""
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    text: Column = F.col(text_column)
    rows = stored(docs.select(
        F.col(id_column).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("group"), F.monotonically_increasing_id().alias("row")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundles = FINE * (shards or ceil(total / capacity) or 1)
    bundle = F.pmod(F.xxhash64("group", F.lit("bundle")), F.lit(bundles))
    sizes = rows.groupBy("group").agg(F.sum("size").alias("size"))
    large = F.col("size") * bundles > total
    # At most `bundles` groups are this large, and at most `bundles` bundles hold the rest.
    items = (sizes.groupBy(large.alias("large"), F.when(large, F.col("group")).otherwise(bundle).alias("item"))
             .agg(F.sum("size").alias("size")).orderBy("large", "item").collect())
    packed = [x["size"] for x in items]
    placed = pack_into(packed, shards) if shards else best_fit_decreasing(packed, capacity)
    session = docs.sparkSession
    table = [(bool(x["large"]), x["item"], shard) for x, shard in zip(items, placed)]
    alone = session.createDataFrame([x[1:] for x in table if x[0]], "group long, alone int")
    bundled = session.createDataFrame([x[1:] for x in table if not x[0]], "bundle long, bundled int")
    dealt = (rows.join(F.broadcast(alone), "group", "left").withColumn("bundle", bundle)
             .join(F.broadcast(bundled), "bundle", "left")
             .withColumn("shard", F.coalesce("alone", "bundled")))
    return (gapless_index(dealt, ["shard"], "row", "slot")
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot"))
