"""Language-model scores of texts from a weighted backoff automaton.

The model is a smoothed bigram model over whole words. Each word seen in
training is a state. From it, arcs lead on for every word that followed it;
for any other word, a failure arc leads to the start state, whose arcs are the
single words. A text is scored in one pass from left to right.

Counts stay distributed. Documents are dealt into blocks. Each block sends the
distinct n-grams of its texts, with its training counts, to the shard that owns
them; the shard adds up all blocks and answers each with totals in the order
asked. A block so receives just the part of the automaton that its own texts
can reach. All three steps grow with the corpus and none holds a whole table.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.storage import stored
from martlake.llm.words import mixed, shard_of, word_hashes

#: Documents in a block. More documents ask for fewer n-grams in all and take more memory.
BLOCK_DOCUMENTS = 5_000
#: Strength of the single-word distribution in that of the words after a state.
PRIOR = 3.0
#: Share of a single word's count that is kept for words never seen.
DISCOUNT = 0.75
END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


class Grams:
    """Words and word pairs of a block of texts, as hashes in text order. Every text ends with one end token."""

    def __init__(self, texts: Iterable[bytes | None]):
        parts = [np.append(word_hashes(text, lower=True), END) for text in texts]
        self.lengths = np.array([len(p) for p in parts], np.int64)
        self.words = np.concatenate([np.empty(0, np.uint64), *parts])
        before = np.roll(self.words, 1)
        self.starts = np.cumsum(self.lengths) - self.lengths
        before[self.starts] = END  # a text begins in the state that the end of another leaves
        self.pairs = mixed(before * _PAIR + self.words)
        self.before = before


def counted(grams: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in order, and how often each occurs at a training place."""
    distinct, places = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(places, training, len(distinct)).astype(np.int64)


class BackoffAutomaton:
    """The states and arcs that one block of texts can reach."""

    def __init__(self, words: np.ndarray, word_counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, total: int, distinct: int):
        self.words, self.word_counts, self.pairs, self.pair_counts = words, word_counts, pairs, pair_counts
        self.total, self.distinct = total, distinct

    def counts(self, words: np.ndarray) -> np.ndarray:
        return self.word_counts[np.searchsorted(self.words, words)]

    def start_arcs(self, counts: np.ndarray) -> np.ndarray:
        """Probability of a single word with this count; words never seen share what the discount leaves."""
        unseen = (DISCOUNT * self.distinct + 1) / (self.total + 1)
        seen = np.maximum(counts - DISCOUNT, 0) / (self.total + 1)
        return np.where(counts > 0, seen, unseen)

    def traverse(self, grams: Grams) -> np.ndarray:
        """Log10 weight of the step that every token takes: its arc, or the failure arc and then an arc of the start state."""
        state = self.counts(grams.before)
        single = self.start_arcs(self.counts(grams.words))
        followed = self.pair_counts[np.searchsorted(self.pairs, grams.pairs)]
        arc = np.log10((followed + PRIOR * single) / (state + PRIOR))
        failure = np.log10(PRIOR / (state + PRIOR))
        return np.where(followed > 0, arc, failure + np.log10(single))


def score_texts(df: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Score all texts under a model learned from the rows where ``training`` is true.

    Returns doc_id, training, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens (all training tokens), base_score (log10
    probability by add-one counts of single words) and score (by the
    automaton). Null and empty texts are one end token. Words are folded to
    lower case in A-Z. Rows that share a doc_id are scored each on its own; an
    empty training set leaves every word unseen.
    """
    spark = df.sparkSession
    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = docs.count() // block_documents + 1
    shards = max(blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)))

    def ask(block: pa.Table) -> pa.Table:
        grams = Grams(block["text"].to_pylist())
        weights = np.repeat(block["training"].to_numpy().astype(float), grams.lengths)
        rows = []
        for order, own in ((1, grams.words), (2, grams.pairs)):
            distinct, counts = counted(own, weights)
            edges = np.searchsorted(shard_of(distinct, shards), np.arange(shards + 1))
            for shard in np.flatnonzero(np.diff(edges)).tolist():
                part = slice(edges[shard], edges[shard + 1])
                rows.append({"shard": shard, "order": order, "block": block["block"][0].as_py(), "grams": distinct[part].tobytes(), "counts": _packed(counts[part])})
        return pa.Table.from_pylist(rows, pa.schema([("shard", pa.int64()), ("order", pa.int64()), ("block", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())]))

    def answer(asked: pa.Table) -> pa.Table:
        asked = asked.sort_by([("block", "ascending")])
        grams = [np.frombuffer(g, np.uint64) for g in asked["grams"].to_pylist()]
        counts = np.concatenate([_unpacked(c) for c in asked["counts"].to_pylist()])
        distinct, places = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(places, counts, len(distinct)).astype(np.int64)
        edges = np.cumsum([len(g) for g in grams])[:-1]
        answers = [_packed(part) for part in np.split(totals[places], edges)]
        size = len(answers)
        stats = [int(totals.sum()), int((totals > 0).sum())]
        return pa.table({
            "shard": asked["shard"], "order": asked["order"], "block": asked["block"], "totals": pa.array(answers, pa.binary()),
            "tokens": pa.array([stats[0]] + [0] * (size - 1), pa.int64()), "distinct": pa.array([stats[1]] + [0] * (size - 1), pa.int64())})

    asked = docs.groupBy("block").applyInArrow(ask, "shard long, order long, block long, grams binary, counts binary")
    answers = stored(asked.groupBy("shard", "order").applyInArrow(answer, "shard long, order long, block long, totals binary, tokens long, distinct long"), "ngram-totals")
    total, distinct = answers.where("order = 1").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def score(block: pa.Table, answered: pa.Table) -> pa.Table:
        answered = answered.sort_by([("order", "ascending"), ("shard", "ascending")])
        grams = Grams(block["text"].to_pylist())
        known = {}
        for order, own in ((1, grams.words), (2, grams.pairs)):
            parts = [_unpacked(t) for o, t in zip(answered["order"].to_pylist(), answered["totals"].to_pylist(), strict=True) if o == order]
            known[order] = np.unique(own), np.concatenate(parts)
        automaton = BackoffAutomaton(*known[1], *known[2], total, distinct)
        counts = automaton.counts(grams.words)
        base = np.log10((counts + 1) / (total + distinct + 1))
        sums = [np.add.reduceat(x, grams.starts) for x in ((counts > 0).astype(np.int64), base, automaton.traverse(grams))]
        return pa.table({
            "doc_id": block["doc_id"], "training": block["training"], "n_tokens": grams.lengths, "n_known": sums[0],
            "train_tokens": np.full(len(grams.lengths), total), "base_score": sums[1], "score": sums[2]})

    fields = f"doc_id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, fields)


def _packed(counts: np.ndarray) -> bytes:
    """Counts in the fewest bytes each that hold the largest one, after a byte that says how many."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return bytes([kind.itemsize]) + counts.astype(kind).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)
