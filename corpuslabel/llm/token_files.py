"""Write token ids in compressed blocks and read them back.

Ids are cut into blocks of 128. A block stores its smallest id, the distances from it
packed at a width that fits nine tenths of them, and the rest as exceptions. An index of
block starts lets any block be decoded alone.

Blocks are gathered into segments of whole documents, one row each of a Parquet folder,
so Spark's own committer covers retried tasks and any storage that Spark reaches will do.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslabel.llm.pieces import TextEncoder, to_bytes, warm

BLOCK = 128
FITS = 0.9
MAGIC = b"PFB1"
#: Ids of whole documents gathered in one segment before the next one starts.
SEGMENT = 1 << 20
SCHEMA = "part int, segment int, before long, ids long, doc_ids array<long>, lengths binary, blocks binary"
SEGMENT_SCHEMA = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("before", pa.int64()), ("ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.binary()), ("blocks", pa.binary())])


def pack_blocks(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers as blocks: header, minima, widths, block starts, exception
    starts, exceptions (place in the block, distance) and the packed distances."""
    n = len(values)
    count = -(-n // BLOCK)
    rows = np.zeros((count, BLOCK), np.uint32)
    rows.ravel()[:n] = values
    if n % BLOCK:
        rows[-1, n % BLOCK:] = values[-1]
    least = rows.min(axis=1) if count else np.empty(0, np.uint32)
    rows -= least[:, None]
    at = int(FITS * (BLOCK - 1))
    fits = np.partition(rows, at, axis=1)[:, at] if count else least
    widths = np.frexp(fits.astype(np.float64))[1].astype(np.uint8)
    over = (rows >> np.minimum(widths, 31)[:, None]).astype(bool) & (widths < 32)[:, None]
    block, place = np.nonzero(over)
    exceptions = np.r_[0, np.cumsum(over.sum(axis=1))].astype(np.uint32)
    starts = np.r_[0, np.cumsum(widths.astype(np.int64) * (BLOCK // 64))].astype(np.uint32)
    words = np.zeros(starts[-1], np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        low = (rows[chosen] & np.uint32((1 << width) - 1)).astype(np.uint64).reshape(-1, 64).T.copy()
        packed = np.zeros((width, low.shape[1]), np.uint64)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            packed[word] |= low[i] << np.uint64(shift)
            if shift + width > 64:
                packed[word + 1] |= low[i] >> np.uint64(64 - shift)
        words[_word_places(starts, chosen, width)] = packed.T.reshape(len(chosen), -1)
    return b"".join([struct.pack("<4sQ", MAGIC, n), least.tobytes(), widths.tobytes(), starts.tobytes(),
                     exceptions.tobytes(), place.astype(np.uint8).tobytes(), rows[block, place].tobytes(),
                     words.tobytes()])


def _word_places(starts: np.ndarray, blocks: np.ndarray, width: int) -> np.ndarray:
    return starts[blocks].astype(np.int64)[:, None] + np.arange(width * (BLOCK // 64))


def unpack_blocks(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The integers of ``pack_blocks``, or only those of blocks ``first`` up to ``last``."""
    magic, n = struct.unpack_from("<4sQ", data)
    if magic != MAGIC:
        raise ValueError("not a file of packed blocks")
    count = -(-n // BLOCK)
    at = 12

    def take(kind: type, size: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(data, kind, size, at)
        at += part.nbytes
        return part

    least, widths = take(np.uint32, count), take(np.uint8, count)
    starts, exceptions = take(np.uint32, count + 1), take(np.uint32, count + 1)
    place, value = take(np.uint8, int(exceptions[-1])), take(np.uint32, int(exceptions[-1]))
    words = take(np.uint64, int(starts[-1]))
    last = count if last is None else min(last, count)
    rows = np.zeros((max(0, last - first), BLOCK), np.uint32)
    own = widths[first:last]
    for width in np.unique(own[own > 0]).tolist():
        chosen = np.flatnonzero(own == width)
        packed = words[_word_places(starts, chosen + first, width)].reshape(-1, width).T.copy()
        low = np.empty((64, packed.shape[1]), np.uint32)
        mask = np.uint64((1 << width) - 1)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            x = packed[word] >> np.uint64(shift)
            if shift + width > 64:
                x |= packed[word + 1] << np.uint64(64 - shift)
            low[i] = x & mask
        rows[chosen] = low.T.reshape(len(chosen), BLOCK)
    lo, hi = exceptions[first], exceptions[max(first, last)]
    of = np.repeat(np.arange(len(rows)), np.diff(exceptions[first:last + 1].astype(np.int64)))
    rows[of, place[lo:hi]] = value[lo:hi]
    rows += least[first:last, None]
    return rows.ravel()[:n - first * BLOCK]


def tokenizer_encoder(path: str, end: int | None = 0) -> Callable[[], Callable[[str | None], bytes]]:
    """Makes, in a worker, a function from a text to its ids by the byte-level BPE tokenizer
    file at ``path``, with id ``end`` appended. The file is read on the driver; special
    tokens are ordinary text."""
    with open(path, encoding="utf-8") as file:
        saved = file.read()

    def make() -> Callable[[str | None], bytes]:
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(saved).model
        # Byte-level vocabularies write printable bytes as themselves, the others as the
        # characters from 256 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        letters = dict(zip((b for b in range(256) if b not in plain), range(256, 512)))

        def ids(token: str) -> bytes:
            return to_bytes([x.id for x in model.tokenize(token.encode().decode("latin-1").translate(letters))])

        text, last = TextEncoder(ids).text, b"" if end is None else to_bytes([end])
        return lambda x: text(x) + last

    return lambda: warm(("tokenizer", path, end), make)


def write_token_files(docs: DataFrame, path: str, encoder: Callable, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode all texts and write their ids to ``path`` in ascending order of the id column,
    nulls first; rows that share an id keep the order of the table.

    ``encoder()`` returns, in a worker, a function from a text or null to the bytes of
    unsigned 32-bit ids. Only the id and the text are read."""
    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                           F.monotonically_increasing_id().alias("row"))
               .repartitionByRange("id", "row").sortWithinPartitions("id", "row").select("id", "text"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(), TaskContext.get().partitionId()
        ids, texts, size, before, number = [], [], 0, 0, 0

        def segment() -> pa.RecordBatch:
            lengths = np.array([len(x) // 4 for x in texts], np.uint32)
            row = {"part": part, "segment": number, "before": before, "ids": size, "doc_ids": ids,
                   "lengths": pack_blocks(lengths), "blocks": pack_blocks(np.frombuffer(b"".join(texts), np.uint32))}
            return pa.RecordBatch.from_pylist([row], SEGMENT_SCHEMA)

        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                ids.append(doc.as_py())
                texts.append(encode(text.as_py()))
                size += len(texts[-1]) // 4
                if size >= SEGMENT:
                    yield segment()
                    before, number = before + size, number + 1
                    ids, texts, size = [], [], 0
        if ids:
            yield segment()

    ordered.mapInArrow(segments, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of ``write_token_files``: ``id``, ``start`` (ids of all documents
    before it) and ``token_ids``, unsigned 32-bit integers in a binary column."""
    stored = spark.read.schema(SCHEMA).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written part, so the window and the broadcast stay small.
    parts = (stored.groupBy("part").agg(F.sum("ids").alias("ids"))
             .select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset")))
    segments = (stored.join(F.broadcast(parts), "part")
                .select((F.col("before") + F.col("offset")).alias("start"), "doc_ids", "lengths", "blocks"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, ids, lengths, blocks = (column[row] for column in batch.columns)
                ends = [0, *accumulate(unpack_blocks(lengths.as_buffer()).tolist())]
                data = unpack_blocks(blocks.as_buffer()).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array([start.as_py() + x for x in ends[:-1]], pa.int64()),
                     pa.array([data[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["id", "start", "token_ids"])

    return segments.mapInArrow(documents, "id long, start long, token_ids binary")
