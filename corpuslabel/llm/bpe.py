"""Byte-level BPE encoding and decoding with a two-tier lookup.

A pre-token that is itself in the vocabulary is resolved by a minimal perfect hash. Any
other one is merged from its bytes: a heap holds the ranks of neighbouring parts, which
form a linked list, and the lowest rank is merged until none is left.
"""

from __future__ import annotations

import base64
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from corpuslabel.llm.pieces import TextEncoder, to_bytes, warm


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file by id. Each line holds a token in base 64 and its id;
    ids are gapless from 0."""
    with open(path, "rb") as lines:
        ranks = {int(i): base64.b64decode(token) for token, i in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1 with one small number for every two keys.

    Keys are hashed into buckets; for each bucket, largest first, a shift is searched that
    sends its keys to free places. Other keys get some place too: compare what is there."""

    def __init__(self, keys: list[bytes]):
        self.size = max(1, len(keys))
        self.shifts = [0] * (self.size // 2 + 1)
        buckets: dict[int, list[int]] = {}
        for key in keys:
            h = xxhash.xxh3_64_intdigest(key)
            buckets.setdefault(h % len(self.shifts), []).append(h)
        free = bytearray(b"\x01") * self.size
        single = []
        for bucket, hashes in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(hashes) == 1:
                single.append(bucket)
                continue
            shift = 0
            while len(places := {self._place(h, shift) for h in hashes}) < len(hashes) or not all(free[p] for p in places):
                shift += 1
            self.shifts[bucket] = shift
            for p in places:
                free[p] = 0
        # A key alone in its bucket takes a free place directly, noted as a negative number.
        for bucket, place in zip(single, (i for i, x in enumerate(free) if x)):
            self.shifts[bucket] = -place - 1

    def _place(self, h: int, shift: int) -> int:
        return (((h ^ shift * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) >> 24) % self.size

    def __call__(self, key: bytes) -> int:
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[h % len(self.shifts)]
        return self._place(h, shift) if shift >= 0 else -shift - 1


class BytePairs:
    """Encodes pre-tokens with a vocabulary in which a lower id is merged first."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ranks = {token: i for i, token in enumerate(tokens)}
        self.place = PerfectHash(tokens)
        self.id_at = [0] * self.place.size
        for i, token in enumerate(tokens):
            self.id_at[self.place(token)] = i

    def encode(self, token: str) -> bytes:
        data = token.encode()
        whole = self.id_at[self.place(data)]
        return to_bytes([whole] if self.tokens[whole] == data else self.merge(data))

    def merge(self, data: bytes) -> list[int]:
        n, rank = len(data), self.ranks.get
        after = list(range(1, n + 1))  # where the part that starts at i ends
        before = list(range(-1, n))    # where the part before it starts; -2: merged away
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(data[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = after[i]
            # The entry is stale if a part of it has been merged since.
            if before[i] == -2 or middle >= n or after[middle] != end or middle == end:
                continue
            after[i], before[middle] = end, -2
            if end < n:
                before[end] = i
                if (r := rank(data[i:after[end]])) is not None:
                    heappush(heap, (r, i, after[end]))
            if i and (r := rank(data[before[i]:end])) is not None:
                heappush(heap, (r, before[i], end))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[data[i:after[i]]])
            i = after[i]
        return ids


def encode_column(text: Column, path: str) -> Column:
    """Token ids of whole texts by the rank file at ``path``, as little-endian unsigned
    32-bit integers in a binary column. Null and empty texts have no ids; special tokens
    are ordinary text. The file is read on the driver."""
    tokens = read_ranks(path)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = warm(("pairs", path), lambda: TextEncoder(BytePairs(tokens).encode))
        return pa.array([encoder.text(t.as_py()) for t in texts], pa.binary())

    return encoded(text)


def decode_column(ids: Column, path: str) -> Column:
    """The bytes that the ids of ``encode_column`` stand for; null stays null."""
    tokens = read_ranks(path)

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        part = tokens.__getitem__
        return pa.array([None if x is None else b"".join(map(part, np.frombuffer(x, "<u4").tolist()))
                         for x in (y.as_py() for y in column)], pa.binary())

    return decoded(ids)
