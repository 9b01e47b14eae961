"""Token ids of a corpus in succinct shard files.

A shard holds the ids of consecutive documents as a wavelet matrix: one plane
of bits per bit of an id, each plane ordered by the bits above it. With sampled
bit counts, one file answers which token stands at a place, how often a token
occurs before a place and where its n-th occurrence is, without unpacking.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tipoff.llm.tokens import text_encoder

MAGIC = b"WVMX"
_HEADER = "<4sIQQ"  # magic, planes, tokens, documents

# Bits between two sampled counts of ones.
_SAMPLE = 512

# Tokens after which a shard is closed; a longer document makes its own larger.
SHARD_TOKENS = 4_000_000


def pack_shard(ids: np.ndarray, doc_ids: list[int | None], doc_tokens: list[int]) -> bytes:
    """One shard file: header, document ids and lengths, then each plane with its samples."""
    planes = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    known = np.array([d is not None for d in doc_ids], np.uint8)
    parts = [struct.pack(_HEADER, MAGIC, planes, len(ids), len(doc_ids)), known.tobytes(),
             np.array([d or 0 for d in doc_ids], "<i8").tobytes(), np.array(doc_tokens, "<i8").tobytes()]
    for plane in reversed(range(planes)):
        ones = (ids >> plane & 1).astype(bool)
        bits = np.packbits(ones, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (_SAMPLE // 8)))
        counts = np.bitwise_count(bits).reshape(-1, _SAMPLE // 8).sum(axis=1, dtype=np.int64)
        samples = np.concatenate([[0], np.cumsum(counts)]).astype("<i8")
        parts += [bits.tobytes(), samples.tobytes()]
        ids = np.concatenate([ids[~ones], ids[ones]])
    return b"".join(parts)


class TokenShard:
    """Reads a shard file; ``get``, ``count`` and ``find`` touch a few bytes per plane."""

    def __init__(self, content: bytes):
        magic, self.planes, self.tokens, docs = struct.unpack_from(_HEADER, content)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = struct.calcsize(_HEADER)

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(content, kind, n, at)
            at += found.nbytes
            return found

        known = take("u1", docs)
        self.doc_ids = [int(d) if k else None for d, k in zip(take("<i8", docs), known)]
        self.doc_tokens = take("<i8", docs)
        blocks = -(-self.tokens // _SAMPLE)
        self._bits, self._ones = [], []
        for _ in range(self.planes):
            self._bits.append(take("u1", blocks * _SAMPLE // 8))
            self._ones.append(take("<i8", blocks + 1))

    def _rank(self, level: int, place: int) -> int:
        """Ones before ``place`` in a plane."""
        block, rest = divmod(place, _SAMPLE)
        total = int(self._ones[level][block])
        if rest:
            start = block * _SAMPLE // 8
            left = int.from_bytes(self._bits[level][start:start + _SAMPLE // 8].tobytes(), "little")
            total += (left & ((1 << rest) - 1)).bit_count()
        return total

    def _zeros(self, level: int) -> int:
        return self.tokens - int(self._ones[level][-1])

    def get(self, place: int) -> int:
        """The token at ``place``."""
        if not 0 <= place < self.tokens:
            raise IndexError(place)
        token = 0
        for level in range(self.planes):
            bit = int(self._bits[level][place >> 3]) >> (place & 7) & 1
            before = self._rank(level, place)
            place = self._zeros(level) + before if bit else place - before
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie after the last plane."""
        first = 0
        for level in range(self.planes):
            a, b = self._rank(level, first), self._rank(level, end)
            if token >> (self.planes - 1 - level) & 1:
                first, end = self._zeros(level) + a, self._zeros(level) + b
            else:
                first, end = first - a, end - b
        return first, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before ``end`` (by default in the whole shard)."""
        if token >> self.planes:
            return 0
        first, last = self._range(token, self.tokens if end is None else end)
        return last - first

    def find(self, token: int, n: int) -> int:
        """The place of the ``n``-th occurrence of ``token``, from 0."""
        if not 0 <= n < self.count(token):
            raise IndexError(n)
        place = self._range(token, self.tokens)[0] + n
        for level in reversed(range(self.planes)):
            bit = token >> (self.planes - 1 - level) & 1
            wanted = place - self._zeros(level) if bit else place
            low, high = 0, self.tokens  # the bit number `wanted` of its kind, by bisection
            while low < high:
                middle = (low + high) // 2
                ones = self._rank(level, middle + 1)
                if (ones if bit else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            place = low
        return place

    def all(self) -> np.ndarray:
        """Every token in order, rebuilt from the last plane up."""
        ids = np.zeros(self.tokens, np.uint32)
        for level in reversed(range(self.planes)):
            ones = np.unpackbits(self._bits[level], count=self.tokens, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            zeros = self._zeros(level)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | np.uint32(1 << (self.planes - 1 - level))
            ids = above
        return ids


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                       id_col: str = "doc_id", text_col: str = "text",
                       shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write the ids of all texts to shard files in ascending id order; returns the file table.

    ``tokenizer`` is the content of a tokenizer file. Every document ends with
    ``end_id``, so null and empty texts hold that id alone; null ids come first,
    and repeated ids stand next to each other. ``path`` becomes a table with one
    row per shard file: ``part`` and ``number`` give the order, ``content`` the
    bytes. Spark commits it as a whole, so a lost executor leaves no broken file.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        part, number = TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        texts: list[bytes] = []

        def close() -> pa.RecordBatch:
            nonlocal number, names, texts
            width = encoder.dtype.itemsize
            content = pack_shard(np.frombuffer(b"".join(texts), encoder.dtype), names,
                                 [len(t) // width for t in texts])
            row = pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                 "tokens": pa.array([sum(map(len, texts)) // width], pa.int64()), "content": [content]})
            number, names, texts = number + 1, [], []
            return row

        size = 0
        for batch in batches:
            encoded = encoder.encode(batch.column("text").to_pylist())
            for name, ids in zip(batch.column("id").to_pylist(), encoded):
                names.append(name)
                texts.append(ids + end)
                size += len(texts[-1]) // encoder.dtype.itemsize
                if size >= shard_tokens:
                    yield close()
                    size = 0
        if names:
            yield close()

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(encode, "part int, number int, tokens long, content binary").write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def read_documents(files: DataFrame) -> DataFrame:
    """One row per document of the shard files: ``id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, content in zip(*(batch.column(c) for c in ("part", "number", "content"))):
                shard = TokenShard(content.as_py())
                ids = memoryview(shard.all().astype("<u4")).cast("B")
                ends = np.cumsum(shard.doc_tokens)
                starts = ends - shard.doc_tokens
                n = len(ends)
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.repeat(part, n), "number": pa.repeat(number, n),
                     "id": pa.array(shard.doc_ids, pa.int64()), "within": pa.array(starts, pa.int64()),
                     "n_tokens": pa.array(shard.doc_tokens, pa.int64()),
                     "ids_crc32": pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64())})

    # running totals per part and over parts, so that no task sees every shard
    parts = files.groupBy("part").agg(F.sum("tokens").alias("total"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    starts = (files.select("part", "number", F.coalesce(F.sum("tokens").over(
        before(Window.partitionBy("part").orderBy("number"))), F.lit(0)).alias("in_part"))
        .join(parts.select("part", F.coalesce(F.sum("total").over(
            before(Window.orderBy("part"))), F.lit(0)).alias("of_part")), "part"))
    return (files.select("part", "number", "content")
            .mapInArrow(read, "part int, number int, id long, within long, n_tokens long, ids_crc32 long")
            .join(starts, ["part", "number"])
            .select("id", (F.col("of_part") + F.col("in_part") + F.col("within")).alias("start"),
                    "n_tokens", "ids_crc32"))
