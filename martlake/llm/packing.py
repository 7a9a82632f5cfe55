"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut. The pieces are dealt into random
groups of bounded size, and each group is packed on its own by first-fit
decreasing. A tournament tree over the free space of the sequences finds the
first one that still has room in logarithmic time.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.bpe import SPLIT_PATTERN, load_ranks
from martlake.llm.storage import stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Pieces packed together in one task. More pieces leave less padding and take more memory.
GROUP_PIECES = 20_000


class FreeSpace:
    """Tournament tree: every inner node holds the larger free space of its two children."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def put(self, length: int) -> tuple[int, int]:
        """Place a piece in the first sequence with room; returns the sequence and the space left in it."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            node += free[node] < length
        left = free[node] = free[node] - length
        sequence = node - self.leaves
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return sequence, left


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece; the longest pieces are placed first, ties in the given order."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree = FreeSpace(len(lengths), capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        sequences[i], left = tree.put(length)
        offsets[i] = capacity - left - length
    return sequences, offsets


class _Vocabulary:
    """Ranks, and the encoding made of them at its first use in a process."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @functools.cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})


def token_pieces(df: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT, keep_ids: bool = False) -> DataFrame:
    """Tokenize every text, append the end id, and cut the ids into pieces of at most ``capacity``.

    Returns doc_id, start, length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers) and doc_tokens, and with ``keep_ids`` the ids
    themselves. A null or empty text is one piece that holds only the end id.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(_Vocabulary(load_ranks(os.fspath(ranks_path))))  # of fixed size

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.value.encoding.encode_to_numpy
        for batch in batches:
            rows, made = [], []
            for row, value in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encode(value or "", disallowed_special=()), end).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity].tobytes()
                    rows.append(row)
                    made.append((start, len(piece) // 4, zlib.crc32(piece), len(ids), piece if keep_ids else None))
            columns = list(zip(*made, strict=True)) or [[]] * 5
            arrays = [batch.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns[:4])]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if keep_ids:
                arrays, names = [*arrays, pa.array(columns[4], pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long{', ids binary' if keep_ids else ''}")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Append sequence_id and offset to every piece.

    Pieces are dealt by a hash of their content and place, so no source,
    document or group of copies meets in one task. Rows that repeat exactly
    stay separate pieces.
    """
    pieces = stored(pieces, "pieces")
    groups = pieces.count() // group_pieces + 1
    columns = pieces.columns
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], kind="stable")
        sequences, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["group"] * 2**32 + sequences, offset=offsets)[[*columns, "sequence_id", "offset"]]

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("group").applyInPandas(pack, f"{fields}, sequence_id long, offset long")


def pack_documents(df: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` tokens; one row per piece.

    Each token of a document lies in exactly one piece. Columns other than the
    id and the text are ignored, so any others may be present. An empty table
    gives no rows.
    """
    return pack_pieces(token_pieces(df, ranks_path, doc_id, text, capacity), capacity)
