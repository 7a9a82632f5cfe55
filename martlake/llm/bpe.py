"""Byte-level byte-pair encoding and decoding of whole texts.

A text is split into pre-tokens by a pattern. Most pre-tokens are vocabulary
entries themselves: a minimal perfect hash answers those with one probe. The
rest start as linked single bytes; a heap of adjacent pairs, ordered by rank
and position, merges them until no pair is in the vocabulary.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from martlake.llm.words import unused_name

# The split pattern that belongs to the rank files. Its alternative for letters stands first, as most matches are words;
# no other alternative can match where that one does.
SPLIT_PATTERN = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens whose ids a task remembers before it starts afresh; bounds its memory.
REMEMBERED = 500_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: per line a base64 token and its rank, which is also its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """Minimal perfect hash from n byte strings to slots 0..n-1, by hash and displace.

    Keys fall into buckets; each bucket, largest first, takes the first
    displacement that sends all its keys to free slots. Buckets of one key
    name a free slot outright.
    """

    def __init__(self, keys: Iterable[bytes], keys_per_bucket: int = 3):
        keys = list(keys)
        self.size = len(keys)
        self.buckets = self.size // keys_per_bucket + 1
        self.displacements = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * self.size
        members: list[list[tuple[int, bytes]]] = [[] for _ in range(self.buckets)]
        for key in keys:
            h = xxh3_64_intdigest(key)
            members[h % self.buckets].append((h, key))
        for bucket in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            if len(members[bucket]) < 2:
                break
            for displacement in itertools.count():
                slots = {self._slot(h, displacement): key for h, key in members[bucket]}
                if len(slots) == len(members[bucket]) and all(self.keys[s] is None for s in slots):
                    break
            self.displacements[bucket] = displacement
            for slot, key in slots.items():
                self.keys[slot] = key
        free = (slot for slot, key in enumerate(self.keys) if key is None)
        for bucket, own in enumerate(members):
            if len(own) == 1:
                slot = next(free)
                self.displacements[bucket], self.keys[slot] = -slot - 1, own[0][1]

    def _slot(self, h: int, displacement: int) -> int:
        return ((h >> 24) + displacement * ((h >> 44) | 1) + displacement * displacement) % self.size

    def find(self, key: bytes) -> int:
        """The slot of a key, or -1 if it isn't one of the keys."""
        if not self.size:
            return -1
        h = xxh3_64_intdigest(key)
        displacement = self.displacements[h % self.buckets]
        slot = -displacement - 1 if displacement < 0 else self._slot(h, displacement)
        return slot if self.keys[slot] == key else -1


class BytePairEncoder:
    """Encodes texts to token ids and decodes ids to bytes, for one vocabulary of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.whole = PerfectHash(ranks)
        self.slot_ids = [ranks[key] for key in self.whole.keys]
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        #: Id of two joined tokens, by the first one's id << 32 | the second one's.
        self.joined = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        # White space is the Unicode property here, which leaves out some control characters that \s has in Python.
        self.pattern = pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        self._begin()

    def _begin(self) -> None:
        self._pieces = _Filled(lambda piece: array("i", self.encode_piece(piece.encode())).tobytes())
        self._split = regex.compile(self.pattern).findall

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_pieces", "_split")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._begin()

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one pre-token."""
        slot = self.whole.find(piece)
        return (self.slot_ids[slot],) if slot >= 0 else self._merged(piece)

    def _merged(self, piece: bytes) -> tuple[int, ...]:
        joined, n = self.joined.get, len(piece)
        ids = [self.byte_ids[byte] for byte in piece]
        after = list(range(1, n + 1))  # where the next part starts
        before = list(range(-1, n))  # where the part before starts
        pair = [joined(a << 32 | b, -1) for a, b in itertools.pairwise(ids)]  # id of the part here joined to the next, or -1
        pair.append(-1)
        heap = [rank * n + i for i, rank in enumerate(pair) if rank >= 0]  # by rank, then by position
        heapify(heap)
        while heap:
            rank, start = divmod(heappop(heap), n)
            if pair[start] != rank:
                continue  # one of the two parts has changed since
            middle = after[start]
            stop = after[start] = after[middle]
            before[stop], pair[middle], ids[middle], ids[start] = start, -1, -1, rank
            pair[start] = new = joined(rank << 32 | ids[stop], -1) if stop < n else -1
            if new >= 0:
                heappush(heap, new * n + start)
            if start:
                left = before[start]
                pair[left] = new = joined(ids[left] << 32 | rank, -1)
                if new >= 0:
                    heappush(heap, new * n + left)
        return tuple([i for i in ids if i >= 0])

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for a null or empty one."""
        if not text:
            return np.empty(0, np.int32)
        if len(self._pieces) > REMEMBERED:
            self._pieces.clear()
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, self._split(text))), np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        """Bytes that the ids stand for; an id outside the vocabulary is an error."""
        return b"".join(map(self.tokens.__getitem__, ids))


class _Filled(dict):
    """Answers by key, worked out at the first use."""

    def __init__(self, answer: Callable):
        self._answer = answer

    def __missing__(self, key):
        answer = self[key] = self._answer(key)
        return answer


@functools.lru_cache(maxsize=4)
def encoder(path: str, pattern: str = SPLIT_PATTERN) -> BytePairEncoder:
    """The encoder of a rank file, built once in a process."""
    return BytePairEncoder(load_ranks(path), pattern)


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Append the token ids of every whole text as an array of integers.

    Null and empty texts get an empty array. Other columns pass through; if
    ``ids`` is already a column, it is replaced. Rows are never moved.
    """
    return _mapped(df, ranks_path, text, ids, T.ArrayType(T.IntegerType(), False), _encoded)


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Append the bytes that an array of token ids stands for; null and empty arrays give no bytes."""
    return _mapped(df, ranks_path, ids, decoded, T.BinaryType(), _decoded)


def _encoded(codec: BytePairEncoder, texts: pa.Array) -> pa.Array:
    arrays = [codec.encode(text) for text in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays) if arrays else [], pa.int32()))


def _decoded(codec: BytePairEncoder, ids: pa.Array) -> pa.Array:
    values, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    return pa.array([codec.decode(values[a:b].tolist()) for a, b in itertools.pairwise([0, *ends.tolist()])], pa.binary())


def _mapped(df: DataFrame, ranks_path: str, source: str, target: str, kind: T.DataType, convert) -> DataFrame:
    codec = df.sparkSession.sparkContext.broadcast(encoder(os.fspath(ranks_path)))  # its size is the vocabulary's
    target = next((c for c in df.columns if c.lower() == target.lower()), target)
    made = unused_name(df, "made")

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, convert(codec.value, batch.column(source))], [*batch.schema.names, made])

    out = df.mapInArrow(convert_batches, T.StructType([*df.schema.fields, T.StructField(made, kind)]))
    return out.select(*(F.col(made).alias(target) if c == target else c for c in df.columns), *([] if target in df.columns else [F.col(made).alias(target)]))
