"""Aligns the tokens that two tokenizers make of the same texts.

Both cut a text's bytes into tokens. Where tokens of both end at the same byte,
the text falls into groups, and the tokens of a group stand for each other.
Groups are found by pointer jumping: every token points to the token farthest
to the right that it overlaps, and following all pointers at once doubles their
reach, until each points to the last token of its group.

How many documents link a pair of ids is counted over all documents. The
pairs that make up a fixed share of all links are few, and every task gets
them; the others are joined.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.bpe import SPLIT_PATTERN, load_ranks
from martlake.llm.storage import stored

#: A pair goes to every task if it has more than one in so many of all pairs in documents. No more pairs than that can.
FREQUENT_PAIRS = 1_000_000
#: Bytes of texts that are aligned at once. A longer text is aligned alone.
CHUNK_BYTES = 1 << 20
#: Pairs that a task holds before it hands on their counts.
HELD_PAIRS = 4_000_000


class BytePairTokens:
    """Tokens of a byte-level BPE vocabulary, given as a file of ranks. The text gets a leading space."""

    def __init__(self, path: str):
        self.ranks = load_ranks(os.fspath(path))

    @functools.cached_property
    def tokens(self) -> list[bytes]:
        found = dict.fromkeys(range(max(self.ranks.values()) + 1), b"") | {rank: token for token, rank in self.ranks.items()}
        return list(found.values())

    @functools.cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("alignment", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encoding.encode_to_numpy(f" {text}", disallowed_special=()).astype(np.int64) for text in texts]


class PieceTokens:
    """Tokens of a sentencepiece model, which adds the leading space itself."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = file.read()

    @functools.cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @functools.cached_property
    def tokens(self) -> list[bytes]:
        model = self._processor
        pieces = ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))
        return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self._processor.encode(texts, num_threads=1)]


def token_groups(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of every A and every B token, numbered from 0, from the lengths of tokens that cover the same bytes."""
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    # The token of the other side that holds a token's last byte reaches at least as far to the right.
    to_b, to_a = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    last = ends_a[to_a] == ends_b
    size = len(ends_a)
    pointer = np.concatenate([to_b + size, np.where(last, np.arange(len(ends_b)) + size, to_a)])
    while not np.array_equal(further := pointer[pointer], pointer):
        pointer = further
    number = np.cumsum(last) - 1
    group = number[pointer - size]
    return group[:size], group[size:]


class Alignment(NamedTuple):
    """Tokens of several texts, one after another. ``texts_*`` are token counts of each text, 0 where it can't be aligned."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    texts_a: np.ndarray
    texts_b: np.ndarray


class Aligner:
    """Two tokenizers, and the tables made of them at their first use in a process."""

    def __init__(self, first: BytePairTokens | PieceTokens, second: BytePairTokens | PieceTokens):
        self.sides = first, second

    @functools.cached_property
    def lengths(self) -> list[np.ndarray]:
        return [np.array([len(t) for t in side.tokens], np.int64) for side in self.sides]

    @functools.cached_property
    def names(self) -> list[str]:
        """Ids as text with what follows them: A inside and at the end of its part of a group, then B likewise."""
        return [f"{i}{mark}" for side, marks in zip(self.sides, (",|", ",;"), strict=True) for mark in marks for i in range(len(side.tokens))]

    def align(self, texts: list[str | None]) -> Alignment:
        encoded = [side.encode([t or "" for t in texts]) for side in self.sides]
        for i, text in enumerate(texts):
            whole = f" {text}".encode()
            if not text or any(b"".join(map(side.tokens.__getitem__, ids[i].tolist())) != whole for side, ids in zip(self.sides, encoded, strict=True)):
                for ids in encoded:
                    ids[i] = ids[i][:0]
        ids_a, ids_b = (np.concatenate([np.empty(0, np.int64), *ids]) for ids in encoded)
        groups = token_groups(self.lengths[0][ids_a], self.lengths[1][ids_b])
        return Alignment(ids_a, ids_b, *groups, *(np.array([len(i) for i in ids], np.int64) for ids in encoded))

    def written_groups(self, found: Alignment) -> list[str]:
        """The groups of every text as ``a1,a2|b1;a3|b2,b3``."""
        size_a, size_b = (len(side.tokens) for side in self.sides)
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (found.group_a, found.group_b))
        groups = np.arange(found.group_a[-1] + 1 if len(found.group_a) else 0)
        order = np.empty(len(found.ids_a) + len(found.ids_b), np.int64)
        order[np.arange(len(found.ids_a)) + np.searchsorted(found.group_b, groups)[found.group_a]] = found.ids_a + size_a * last_a
        order[np.arange(len(found.ids_b)) + np.searchsorted(found.group_a, groups, "right")[found.group_b]] = found.ids_b + 2 * size_a + size_b * last_b
        ends = np.cumsum(found.texts_a + found.texts_b).tolist()
        return ["".join(map(self.names.__getitem__, order[a:b].tolist()))[:-1] for a, b in zip([0, *ends], ends, strict=False)]

    def linked_pairs(self, found: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct linked id pairs of every text, as text number, pair and how often it occurs there, in order.

        A pair is the A id times the number of B tokens, plus the B id.
        """
        text = np.repeat(np.arange(len(found.texts_a)), found.texts_a)
        first = np.searchsorted(found.group_b, found.group_a)
        partners = np.searchsorted(found.group_b, found.group_a, "right") - first
        token = np.repeat(np.arange(len(found.ids_a)), partners)
        partner = np.arange(len(token)) + np.repeat(first - np.cumsum(partners) + partners, partners)
        pairs = len(self.sides[0].tokens) * len(self.sides[1].tokens)
        codes = text[token] * pairs + found.ids_a[token] * len(self.sides[1].tokens) + found.ids_b[partner]
        codes, times = np.unique(codes, return_counts=True)
        return codes // pairs, codes % pairs, times


def chunks(texts: Iterable[str | None], size: int = CHUNK_BYTES) -> Iterator[list[str | None]]:
    """Texts in lists of about ``size`` characters."""
    held, length = [], 0
    for text in texts:
        held.append(text)
        length += len(text or "")
        if length >= size:
            yield held
            held, length = [], 0
    if held:
        yield held


def packed(values: np.ndarray) -> bytes:
    """Ascending numbers, or small ones, in few bytes: differences, their first bytes together, then the second ones."""
    return zstandard.compress(np.diff(values, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<i8").ravel())


def align_texts(df: DataFrame, first: BytePairTokens | PieceTokens, second: BytePairTokens | PieceTokens, text: str = "text") -> DataFrame:
    """Append ``groups``, the aligned ids of every text as ``a1,a2|b1;a3|b2,b3``.

    It is empty for null and empty texts, and where a tokenizer changes the
    text, so that its tokens don't spell it. A column named groups is replaced.
    """
    aligner = df.sparkSession.sparkContext.broadcast(Aligner(first, second))  # two vocabularies of fixed size
    kept = [c for c in df.columns if c.lower() != "groups"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = [g for c in chunks(batch.column(kept.index(text)).to_pylist()) for g in aligner.value.written_groups(aligner.value.align(c))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(groups, pa.string())], [*kept, "groups"])

    rows = df.select(*kept)
    return rows.mapInArrow(align, rows.select("*", F.lit("").alias("groups")).schema)


def _aligned_rows(aligner: Aligner, texts: list[str | None], row: int) -> dict[str, pa.Array]:
    """What ``alignment_statistics`` keeps of every text, numbered from ``row``."""
    found = aligner.align(texts)
    owner, pairs, times = aligner.linked_pairs(found)
    edges = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
    own = [slice(*edge) for edge in itertools.pairwise(edges)]
    written = aligner.written_groups(found)
    return {
        "row": pa.array(range(row, row + len(texts)), pa.int64()), "n_a": pa.array(found.texts_a), "n_b": pa.array(found.texts_b),
        "n_groups": pa.array([w.count(";") + 1 if w else 0 for w in written], pa.int64()),
        "n_links": pa.array([int(times[part].sum()) for part in own], pa.int64()),
        "groups_sha256": pa.array([hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written], pa.string()),
        "pairs": pa.array([packed(pairs[part]) for part in own], pa.binary()), "times": pa.array([packed(times[part]) for part in own], pa.binary()),
    }


def pair_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the texts that hold each pair, among those of one task."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        pairs, documents = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], ["pair", "documents"])

    for batch in batches:
        for data in batch.column("pairs").to_pylist():
            held.append(unpacked(data))
            size += len(held[-1])
            if size >= HELD_PAIRS:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def alignment_statistics(df: DataFrame, first: BytePairTokens | PieceTokens, second: BytePairTokens | PieceTokens, doc_id: str = "doc_id", text: str = "text",
                         frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of every text align, and how usual its links are among all documents.

    Returns doc_id, n_a, n_b, n_groups, n_links (pairs of an A and a B token of
    one group), n_best (links whose pair no other pair of that A id surpasses in
    documents), count_sum (documents that have the pair, summed over links) and
    groups_sha256. Texts without groups (see ``align_texts``) have zeros and an
    empty digest. Rows that share a doc_id count as separate documents. An empty
    table gives no rows.
    """
    context = df.sparkSession.sparkContext
    aligner = context.broadcast(Aligner(first, second))  # two vocabularies of fixed size
    size_a, size_b = len(first.tokens), len(second.tokens)
    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for texts in chunks(batch.column("text").to_pylist()):
                columns = {"doc_id": batch.column("doc_id").slice(done, len(texts))} | _aligned_rows(aligner.value, texts, row)
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
                done, row = done + len(texts), row + len(texts)

    counts = "n_a long, n_b long, n_groups long, n_links long"
    aligned = stored(docs.mapInArrow(align, f"doc_id {kind}, row long, {counts}, groups_sha256 string, pairs binary, times binary"), "aligned-texts")
    usual = stored(aligned.select("pairs").mapInArrow(pair_documents, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents")), "linked-pairs")
    total = usual.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    frequent = usual.where(F.col("documents") * frequent_pairs > total).orderBy("pair").toArrow()  # fewer than frequent_pairs rows
    highest = usual.groupBy(F.expr(f"pair div {size_b}").alias("a")).agg(F.max("documents").alias("documents")).toArrow()  # a row for each A id
    best = np.zeros(size_a, np.int64)
    best[highest["a"].to_numpy()] = highest["documents"].to_numpy()
    known = context.broadcast((frequent["pair"].to_numpy(), frequent["documents"].to_numpy(), best))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, best = known.value
        for batch in batches:
            made = []
            for data, times in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist(), strict=True):
                own, times = unpacked(data), unpacked(times)
                place = np.searchsorted(pairs, own)
                found = np.append(pairs, -1)[place] == own
                count = documents[place[found]]
                rest = [{"pair": p, "times": n} for p, n in zip(own[~found].tolist(), times[~found].tolist(), strict=True)]
                made.append((int(times[found][count == best[own[found] // size_b]].sum()), int((times[found] * count).sum()), rest))
            columns = list(zip(*made, strict=True)) or [[], [], []]
            kept = batch.drop_columns(["pairs", "times"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())])))],
                [*kept.schema.names, "n_best", "count_sum", "rest"])

    fields = f"doc_id {kind}, row long, {counts}, groups_sha256 string, n_best long, count_sum long"
    weighed = stored(aligned.mapInArrow(weigh, f"{fields}, rest array<struct<pair: long, times: long>>"), "weighed-texts")
    most = usual.groupBy(F.expr(f"pair div {size_b}").alias("a")).agg(F.max("documents").alias("most"))
    rare = weighed.select("row", F.inline("rest")).join(usual.where(F.col("documents") * frequent_pairs <= total), "pair")
    rare = rare.withColumn("a", F.expr(f"pair div {size_b}")).join(most, "a").groupBy("row").agg(
        F.sum(F.when(F.col("documents") == F.col("most"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("documents") * F.col("times")).alias("rare_sum"))
    return weighed.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256")
