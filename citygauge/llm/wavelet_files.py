"""Token ids of a corpus in compressed, searchable files: one wavelet matrix per shard.

A wavelet matrix keeps a sequence of ids as bit-planes, highest bit first. After
each plane the ids are dealt stably, those with bit 0 before those with bit 1.
Ranks on the planes then give the id at a position, the number of times an id
occurs in a range, and the position of its n-th occurrence, from the compressed
file alone.
"""

from __future__ import annotations

import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .encoding import encoder
from .files import read_file, write_file
from .support import map_batches, stage

MAGIC = b"WMTOKEN1"
HEADER = struct.Struct("<8sQQI")
# Tokens after which a shard is closed; building one takes about 40 bytes for each.
SHARD_TOKENS = 1 << 21
WORD = 64


class WaveletMatrix:
    """Ids with access, rank and select on bit-planes.

    ``planes`` holds the bits packed into bytes, lowest first, and ``zeros`` the
    number of zero bits of each plane.
    """

    def __init__(self, size: int, planes: list[np.ndarray], zeros: list[int]):
        self.size, self.planes, self.zeros = size, planes, zeros
        self._ranks: list[tuple[np.ndarray, np.ndarray]] | None = None

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """From unsigned ids; as many planes as the largest id needs bits."""
        depth = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        current = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        planes, zeros = [], []
        for level in range(depth - 1, -1, -1):
            ones = (current & current.dtype.type(1 << level)) != 0
            planes.append(np.packbits(ones, bitorder="little"))
            low = current.take(np.flatnonzero(~ones))  # several times faster than a mask
            zeros.append(len(low))
            current = np.concatenate([low, current.take(np.flatnonzero(ones))])
        return cls(len(ids), planes, zeros)

    def ids(self) -> np.ndarray:
        """The whole sequence, plane by plane from the last."""
        depth = len(self.planes)
        current = np.zeros(self.size, np.uint16 if depth <= 16 else np.uint32)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            before = np.empty_like(current)
            before[np.flatnonzero(~ones)] = current[:zeros]
            before[np.flatnonzero(ones)] = current[zeros:] | current.dtype.type(1 << level)
            current = before
        return current.astype("<u4")

    def _ones(self, level: int, at: int) -> int:
        """One bits of a plane before position ``at``."""
        if self._ranks is None:
            self._ranks = []
            for plane in self.planes:
                words = np.zeros(len(plane) // 8 + 1, "<u8")
                words.view(np.uint8)[:len(plane)] = plane
                self._ranks.append((words, np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])))
        words, before = self._ranks[level]
        word, bit = divmod(at, WORD)
        return int(before[word]) + (int(words[word]) & (1 << bit) - 1).bit_count()

    def _next(self, level: int, at: int, bit: int) -> int:
        ones = self._ones(level, at)
        return self.zeros[level] + ones if bit else at - ones

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        token = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at >> 3]) >> (at & 7) & 1
            token = token << 1 | bit
            at = self._next(level, at, bit)
        return token

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        depth = len(self.planes)
        if token < 0 or token >> depth:
            return 0, 0
        for level in range(depth):
            bit = token >> depth - 1 - level & 1
            start, stop = self._next(level, start, bit), self._next(level, stop, bit)
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs in ``start:stop``."""
        low, high = self._range(token, start, self.size if stop is None else stop)
        return high - low

    def select(self, token: int, nth: int) -> int:
        """Position of the n-th occurrence of an id, from 0."""
        low, high = self._range(token, 0, self.size)
        if not 0 <= nth < high - low:
            raise IndexError(nth)
        at = low + nth
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> len(self.planes) - 1 - level & 1
            wanted = at - self.zeros[level] if bit else at
            first, last = 0, self.size  # the shortest prefix of the plane that holds one more such bit
            while first < last:
                middle = (first + last) // 2
                ones = self._ones(level, middle + 1)
                if (ones if bit else middle + 1 - ones) > wanted:
                    last = middle
                else:
                    first = middle + 1
            at = first
        return at

    def positions(self, token: int) -> list[int]:
        """All positions of an id."""
        return [self.select(token, n) for n in range(self.count(token))]


def dump(matrix: WaveletMatrix, doc_ids: np.ndarray, known: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """The parts of a file: header, documents (id, whether it has one, number of tokens), planes."""
    pack = zstandard.ZstdCompressor(level=1).compress
    documents = [np.diff(doc_ids, prepend=0).astype("<i8"), known.astype(np.uint8), lengths.astype("<u8")]
    bodies = [pack(part.tobytes()) for part in (*documents, np.array(matrix.zeros, "<u8"), *matrix.planes)]
    sizes = struct.pack(f"<{len(bodies)}Q", *map(len, bodies))
    return [HEADER.pack(MAGIC, matrix.size, len(lengths), len(matrix.planes)), sizes, *bodies]


def load(data: bytes) -> tuple[WaveletMatrix, np.ndarray, np.ndarray, np.ndarray]:
    """The matrix, document ids, whether each document has an id, and document lengths of a file's bytes."""
    magic, size, _, depth = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token file of this format")
    sizes = struct.unpack_from(f"<{4 + depth}Q", data, HEADER.size)
    at, parts = HEADER.size + 8 * len(sizes), []
    unpack = zstandard.ZstdDecompressor().decompress
    for length in sizes:
        parts.append(unpack(data[at:at + length]))
        at += length
    matrix = WaveletMatrix(size, [np.frombuffer(p, np.uint8) for p in parts[4:]],
                           np.frombuffer(parts[3], "<u8").astype(int).tolist())
    return (matrix, np.cumsum(np.frombuffer(parts[0], "<i8")), np.frombuffer(parts[1], np.uint8).astype(bool),
            np.frombuffer(parts[2], "<u8").astype(np.int64))


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0, text: str = "text",
                      doc_id: str = "doc_id", shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode whole texts, each followed by ``end_id``, into files under ``folder`` in ascending doc_id order.

    Returns the list of files: path, n_documents, n_tokens and ``start``, the
    tokens in the files before. Only listed files count; a task that is run again
    leaves a file that no list names. A null text is ``end_id`` alone; rows
    without doc_id come first, repeated rows each are a document, and an empty
    table gives an empty list. A document is never split over files.
    """
    end = end_id.to_bytes(4, "little")

    def batches(source):
        encode, part, number = encoder(vocabulary).ids, TaskContext.get().partitionId(), 0
        keys, lengths, ids, held = [], [], [], 0

        def close():
            path = f"{folder}/{part:06d}-{number:04d}-{uuid.uuid4().hex}.wmt"
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"))
            known = np.array([k is not None for k in keys])
            write_file(path, dump(matrix, np.array([k or 0 for k in keys], np.int64), known, np.array(lengths)))
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "path": path,
                                                "n_documents": len(keys), "n_tokens": held}])

        for batch in source:
            for key, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(encode(content.as_py()) + end)
                keys.append(key)
                lengths.append(len(ids[-1]) // 4)
                held += lengths[-1]
                if held >= shard_tokens:
                    yield close()
                    keys, lengths, ids, held, number = [], [], [], 0, number + 1
        if keys:
            yield close()

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    written = stage(map_batches(ordered, batches, "part long, number long, path string, n_documents long, n_tokens long"),
                    "token-files")
    # One row for each file: a small table even for a very large corpus.
    before = F.sum("n_tokens").over(Window.orderBy("part", "number")) - F.col("n_tokens")
    return written.select("path", "n_documents", "n_tokens", before.alias("start"))


def _read(files: DataFrame, column: str, kind: str, values) -> DataFrame:
    """(doc_id, start, n_tokens, ``column``) of every document; ``values`` takes a file's id bytes and document edges."""
    def batches(source):
        for batch in source:
            for row in batch.to_pylist():
                matrix, doc_ids, known, lengths = load(read_file(row["path"]))
                ids, edges = memoryview(matrix.ids()).cast("B"), np.concatenate([[0], np.cumsum(lengths)])
                for at in range(0, len(lengths), 512):
                    part = slice(at, min(at + 512, len(lengths)))
                    own = edges[at:part.stop + 1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[part], mask=~known[part]), pa.array(own[:-1] + row["start"]),
                         pa.array(lengths[part]), values(ids, 4 * own)], ["doc_id", "start", "n_tokens", column])

    listed = files.select("path", "start")
    return map_batches(listed.repartition(max(1, files.count()), "path"), batches,
                       f"doc_id long, start long, n_tokens long, {column} {kind}")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the listed files; ``ids`` as little-endian unsigned 32-bit.

    ``start`` is the number of tokens of all documents before.
    """
    return _read(files, "ids", "binary", lambda ids, edges: pa.array(
        [bytes(ids[a:b]) for a, b in zip(edges, edges[1:], strict=False)], pa.binary()))


def checksums(files: DataFrame) -> DataFrame:
    """Like ``read_token_files`` with ``ids_crc32``, the checksum of the ids, in their place, so that they need not travel."""
    return _read(files, "ids_crc32", "long", lambda ids, edges: pa.array(
        [zlib.crc32(ids[a:b]) for a, b in zip(edges, edges[1:], strict=False)], pa.int64()))
