"""Passages that repeat across or within documents, from a sparse suffix array.

Of all suffixes of the texts, only those at minimisers are kept: places whose
next words have the smallest hash among their neighbours, which equal passages
choose alike. Kept suffixes are sorted by their first words, and neighbours that
agree are repeats. Around those places alone, matches are then extended to the
left and right, one window of the least passage length after the other, for as
long as the same window occurs elsewhere. Every passage of that length or more
holds a minimiser, so none is missed.

Documents are dealt into blocks. For each sort, a block sends sorted hashes to
the shards that own their ranges, and gets back those that repeat. A passage in
a third of all documents costs each block one hash.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.words import mixed, shard_of, unused_name, window_hashes, word_hashes

#: Words from which on a repeated passage counts.
PASSAGE_WORDS = 50
#: Words by which suffixes are first compared.
SUFFIX_WORDS = 20
BLOCK_DOCUMENTS = 5_000
WORD_AND_SPACE = re.compile(rb"(?:\A[ \t-\r]+)?[^ \t-\r]+[ \t-\r]*")

HASHES = "shard long, block long, hashes binary, owners binary, repeated binary"


def minimisers(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Places of the smallest hash in every run of ``reach`` places."""
    if len(hashes) < reach:
        return np.empty(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(hashes, reach)
    return np.unique(runs.argmin(axis=1) + np.arange(len(runs)))


class Block:
    """The distinct texts of a block by document, with the hashes of their words end to end."""

    def __init__(self, table: pa.Table, passage: int):
        rows = sorted(set(zip(table["owner"].to_pylist(), table["text"].to_pylist(), strict=True)))
        self.owners = [owner for owner, _ in rows]
        self.texts = [text for _, text in rows]
        self.words = [word_hashes(text) for text in self.texts]
        self.windows = [window_hashes(words, passage) for words in self.words]

    def suffixes(self, passage: int, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Of every text: the places of its kept suffixes, and the hashes of their first words."""
        out = []
        for words, windows in zip(self.words, self.windows, strict=True):
            beginnings = window_hashes(words, size) if len(windows) else np.empty(0, np.uint64)
            places = minimisers(mixed(beginnings), passage - size + 1)
            out.append((places, beginnings[places]))
        return out


def _sent(block: int, hashes: np.ndarray, owners: np.ndarray, shards: int) -> pa.Table:
    """Distinct hashes of a block by shard, each with its first owner and whether it repeats in the block."""
    order = np.lexsort((owners, hashes))
    distinct, first, counts = np.unique(hashes[order], return_index=True, return_counts=True)
    owners, repeated = owners[order][first], (counts > 1).astype(np.uint8)
    edges = np.searchsorted(shard_of(distinct, shards), np.arange(shards + 1))
    parts = [(s, slice(edges[s], edges[s + 1])) for s in np.flatnonzero(np.diff(edges)).tolist()]
    return pa.table({
        "shard": pa.array([s for s, _ in parts], pa.int64()), "block": pa.array([block] * len(parts), pa.int64()),
        **{name: pa.array([values[p].tobytes() for _, p in parts], pa.binary()) for name, values in (("hashes", distinct), ("owners", owners), ("repeated", repeated))}})


def _repeats(sent: pa.Table) -> pa.Table:
    """Tell every block which of its hashes repeat anywhere, and the first owner of each."""
    hashes, owners, repeated = (
        [np.frombuffer(v, kind) for v in sent[name].to_pylist()] for name, kind in (("hashes", np.uint64), ("owners", np.int64), ("repeated", np.uint8)))
    every, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((owner, every))
    distinct, first, counts = np.unique(every[order], return_index=True, return_counts=True)
    again = counts > 1
    again[np.searchsorted(distinct, every[np.concatenate(repeated) > 0])] = True
    first_owner = owner[order][first]
    told = []
    for own in hashes:
        places = np.searchsorted(distinct, own)
        keep = again[places]
        told.append((own[keep].tobytes(), first_owner[places[keep]].tobytes(), b""))
    columns = zip(*told, strict=True)
    return pa.table({"shard": sent["shard"], "block": sent["block"], **{name: pa.array(c, pa.binary()) for name, c in zip(("hashes", "owners", "repeated"), columns, strict=True)}})


def _told(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All repeated hashes of a block in order, with their first owners."""
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
    owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
    order = np.argsort(hashes)
    return hashes[order], owners[order]


def _places(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Index of each hash among the known ones, or -1."""
    if not len(known):
        return np.full(len(hashes), -1)
    places = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[places] == hashes, places, -1)


def _by_block(df: DataFrame, doc_id: str, text: str, passage: int, size: int, finish: Callable, fields: str) -> DataFrame:
    """Find the repeated windows of every block's texts and hand them to ``finish``."""
    docs = df.select(_owner(doc_id, text).alias("owner"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    blocks = docs.count() // BLOCK_DOCUMENTS + 1
    shards = max(blocks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    docs = docs.withColumn("block", F.pmod(F.xxhash64("owner"), F.lit(blocks))).groupBy("block")

    def send_suffixes(table: pa.Table) -> pa.Table:
        found = [hashes for _, hashes in Block(table, passage).suffixes(passage, size)]
        hashes = np.concatenate([np.empty(0, np.uint64), *found])
        return _sent(table["block"][0].as_py(), hashes, np.zeros(len(hashes), np.int64), shards)

    def send_windows(table: pa.Table, told: pa.Table) -> pa.Table:
        known, _ = _told(told)
        block, hashes, owners = Block(table, passage), [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for owner, windows, (places, beginnings) in zip(block.owners, block.windows, block.suffixes(passage, size), strict=True):
            near = np.zeros(len(windows) + 1, np.int64)  # windows that hold a repeated suffix's first words
            for place in places[_places(beginnings, known) >= 0].tolist():
                near[max(0, place + size - passage)] += 1
                near[min(len(windows), place + 1)] -= 1
            chosen = windows[np.cumsum(near[:-1]) > 0]
            hashes.append(chosen)
            owners.append(np.full(len(chosen), owner))
        return _sent(table["block"][0].as_py() if table.num_rows else 0, np.concatenate(hashes), np.concatenate(owners), shards)

    def finish_block(table: pa.Table, told: pa.Table) -> pa.Table:
        known, first_owners = _told(told)
        block, seen, rows = Block(table, passage), np.zeros(len(known), bool), []
        for owner, text, windows in zip(block.owners, block.texts, block.windows, strict=True):
            places = _places(windows, known)
            hit = np.flatnonzero(places >= 0)
            at = places[hit]
            original = np.zeros(len(hit), bool)  # the first place of a passage's first owner
            original[np.unique(at, return_index=True)[1]] = True
            original &= (first_owners[at] == owner) & ~seen[at]
            seen[at[original]] = True
            rows += finish(owner, text, hit[~original], first_owners[at[~original]])
        return pa.Table.from_pylist(rows, schema)

    schema = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]) for name, kind in (f.split() for f in fields.split(", "))])
    suffixes = docs.applyInArrow(send_suffixes, HASHES).groupBy("shard").applyInArrow(_repeats, HASHES)
    windows = docs.cogroup(suffixes.groupBy("block")).applyInArrow(send_windows, HASHES).groupBy("shard").applyInArrow(_repeats, HASHES)
    return docs.cogroup(windows.groupBy("block")).applyInArrow(finish_block, fields)


def _owner(doc_id: str, text: str) -> F.Column:
    """The integer id; rows without one get a large number made from their text."""
    return F.coalesce(F.col(doc_id).cast("long"), F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62))


def repeated_passages(df: DataFrame, doc_id: str = "doc_id", text: str = "text", passage: int = PASSAGE_WORDS, size: int = SUFFIX_WORDS) -> DataFrame:
    """Every later copy of a passage of ``passage`` words or more.

    Returns doc_id, first_doc_id (the smallest id that holds the passage; the
    same one for a repeat within a document), start and stop (word numbers, stop
    excluded) and n_words. Copies whose parts come first in different documents
    give one row for each. Texts that are null, empty or shorter than a passage
    have no rows. Ids are integers; rows that repeat both id and text count once,
    and rows without an id appear with a number made from their text.
    """

    def spans(owner: int, _: bytes, starts: np.ndarray, firsts: np.ndarray) -> list[dict]:
        edges = np.flatnonzero((np.diff(starts) != 1) | (np.diff(firsts) != 0)) + 1
        return [
            {"doc_id": owner, "first_doc_id": int(firsts[a]), "start": int(starts[a]), "stop": (stop := int(starts[b - 1]) + passage), "n_words": stop - int(starts[a])}
            for a, b in itertools.pairwise([0, *edges.tolist(), len(starts)]) if b > a]

    return _by_block(df, doc_id, text, passage, size, spans, "doc_id long, first_doc_id long, start long, stop long, n_words long")


def without_repeated_passages(df: DataFrame, doc_id: str = "doc_id", text: str = "text", passage: int = PASSAGE_WORDS, size: int = SUFFIX_WORDS) -> DataFrame:
    """The same rows and columns, with later copies of repeated passages cut from the text.

    The first copy, by document id and place, stays whole. A text that consists
    of such copies only becomes empty; null texts stay null.
    """

    def cut(owner: int, value: bytes, starts: np.ndarray, _: np.ndarray) -> list[dict]:
        if not len(starts):
            return []
        gone = np.zeros(int(starts[-1]) + passage + 1, np.int64)
        np.add.at(gone, starts, 1)
        np.add.at(gone, starts + passage, -1)
        return [{"made_owner": owner, "made_before": value.decode(), "made_text": _without_words(value, np.cumsum(gone) > 0).decode()}]

    owner, before, after = (unused_name(df, name) for name in ("made_owner", "made_before", "made_text"))
    changed = _by_block(df, doc_id, text, passage, size, cut, "made_owner long, made_before string, made_text string")
    changed = changed.select(F.col("made_owner").alias(owner), F.xxhash64("made_before").alias(before), F.col("made_text").alias(after))
    keyed = df.withColumns({owner: _owner(doc_id, text), before: F.xxhash64(text)})
    return keyed.join(changed, [owner, before], "left").select(*(F.coalesce(after, text).alias(c) if c == text else F.col(c) for c in df.columns))


def _without_words(text: bytes, gone: np.ndarray) -> bytes:
    """Cut the marked words, each with the white space after it."""
    kept = []
    for number, word in enumerate(WORD_AND_SPACE.finditer(text)):
        if number >= len(gone) or not gone[number]:
            kept.append(word[0])
    return b"".join(kept)
