"""Phrases whose words occur together more often than their frequencies explain, in each language.

A phrase can only be frequent if all shorter phrases in it are. So phrases are
counted level by level. Those found frequent at one level go to all tasks as a
double-array trie, and each task moves the states of all text positions through
it at once, word by word. Where one frequent phrase begins and another a word
later, the phrase that spans both is a candidate; its places are counted, and
the tasks' counts are summed. Candidates are never listed by joining phrases at
a shared word, as a frequent word would join far more than the texts hold.

A trie has a bounded size: if more phrases are frequent, they are dealt to
several tries, and the texts are read once for each.
"""

from __future__ import annotations

import functools
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from martlake.llm.storage import stored
from martlake.llm.words import mixed, shard_of

#: Words of the longest phrase.
LONGEST = 5
#: Occurrences that make a phrase frequent.
LEAST_COUNT = 100
#: Phrases of a trie, on average where they are dealt to several.
TRIE_PHRASES = 200_000
#: Bytes of texts whose positions are moved at once. A longer text is taken alone.
CHUNK_BYTES = 4 << 20
#: Distinct words or phrases that a task holds before it hands on their counts.
HELD_PHRASES = 1_000_000
NO_LANGUAGE = "und"
#: A word's number is spelled in digits of so many bits, so that no state has many arcs.
DIGIT_BITS = 6
#: States with as many arcs get a block of slots of their own.
MANY_ARCS = 8

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Stands between pieces and between texts. UTF-8 has no such byte.
_BREAK = b"\xff"
#: Folds A-Z, makes tabs spaces, and marks what ends a piece.
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)


def words_and_breaks(text: bytes) -> list[bytes]:
    """Words of a text in lower case, with a break wherever a piece ends."""
    return text.translate(_FOLDED).replace(_BREAK, b" \xff ").split()


def word_keys(language: str, words: Iterable[bytes]) -> np.ndarray:
    """Hashes of words of one language; a break is 0."""
    seed = xxh3_64_intdigest(language.encode())
    return np.fromiter((0 if word == _BREAK else xxh3_64_intdigest(word, seed) for word in words), np.uint64)


def extended(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of phrases that go on with one more word each."""
    return mixed(phrases * _STEP + words)


def phrase_keys(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Keys of the phrases of ``length`` words that begin at some positions."""
    keys = words[at]
    for further in range(1, length):
        keys = extended(keys, words[at + further])
    return keys


class Trie:
    """Double-array trie of phrases of equal length.

    A state's arc for a digit leads to the slot at its base plus the digit, if
    that slot names the state as its parent. Slot 0 is the start.
    """

    def __init__(self, phrases: np.ndarray):
        """``phrases`` has one row of word keys for each phrase."""
        self.length = phrases.shape[1]
        self.words, numbers = np.unique(phrases, return_inverse=True)
        self.digits = max(1, -(-(len(self.words) - 1).bit_length() // DIGIT_BITS))
        numbers = numbers.reshape(phrases.shape)
        spelled = [self._digit(numbers[:, word], digit) for word in range(self.length) for digit in range(self.digits)]
        levels, node, nodes = [], np.zeros(len(phrases), np.int64), 1
        for digits in spelled:
            arcs, place = np.unique((node << DIGIT_BITS) + digits, return_inverse=True)
            levels.append(arcs)
            node = place
            nodes += len(arcs)
        self.shared = 4 * nodes  # slots for states with few arcs; blocks of the others follow
        self.base = np.zeros(self.shared + (1 << DIGIT_BITS), np.int32)
        self.parent = np.full(len(self.base), -1, np.int32)
        self.parent[0] = 0
        slots, self._random = np.zeros(1, np.int64), np.random.default_rng(0)
        for arcs in levels:
            slots = self._place(slots[arcs >> DIGIT_BITS], arcs & ((1 << DIGIT_BITS) - 1))
        del self._random

    def _digit(self, numbers: np.ndarray, digit: int) -> np.ndarray:
        return (numbers >> (DIGIT_BITS * digit)) & ((1 << DIGIT_BITS) - 1)

    def _place(self, states: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Find bases for states, whose arcs stand in order, so that all arcs lead to free slots; returns these.

        Every state tries a random base; those that meet another or a taken slot try again.
        """
        heads = np.append(True, states[1:] != states[:-1])
        owner, owners = np.cumsum(heads) - 1, states[heads]
        many = np.bincount(owner) >= MANY_ARCS
        base = np.zeros(len(owners), np.int64)
        base[many] = len(self.base) + (np.arange(many.sum()) << DIGIT_BITS)
        blocks = int(many.sum()) << DIGIT_BITS
        self.base = np.concatenate([self.base, np.zeros(blocks, np.int32)])
        self.parent = np.concatenate([self.parent, np.full(blocks, -1, np.int32)])
        waiting = ~many
        while waiting.any():
            base[waiting] = self._random.integers(0, self.shared, int(waiting.sum()))
            arcs = np.flatnonzero(waiting[owner])
            slots = base[owner[arcs]] + digits[arcs]
            _, place, times = np.unique(slots, return_inverse=True, return_counts=True)
            met = np.bincount(owner[arcs], (times[place] > 1) | (self.parent[slots] >= 0), len(owners)) > 0
            done = ~met[owner[arcs]]
            self.parent[slots[done]] = states[arcs[done]]
            waiting &= met
        slots = base[owner] + digits
        self.parent[slots] = states
        self.base[owners] = base
        return slots

    def begins(self, words: np.ndarray) -> np.ndarray:
        """Positions, in order, at which a phrase of the trie begins."""
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[place] == words
        at = np.flatnonzero(known[: max(len(words) - self.length + 1, 0)])
        state = np.zeros(len(at), np.int64)
        for word in range(self.length):
            alive = known[at + word]
            at, state = at[alive], state[alive]
            for digit in range(self.digits):
                slot = self.base[state] + self._digit(place[at + word], digit)
                alive = self.parent[slot] == state
                at, state = at[alive], slot[alive]
        return at


def candidate_places(words: np.ndarray, trie: Trie, part: int = 0, parts: int = 1) -> np.ndarray:
    """Positions of phrases one word longer than the trie's, of which both the beginning and the end are frequent.

    If phrases are dealt to several tries, an end that belongs to another one passes unchecked.
    """
    begins = trie.begins(words)
    frequent = np.zeros(len(words) + 1, bool)
    frequent[begins] = True
    at = begins[begins + trie.length < len(words)]
    at = at[words[at + trie.length] > 0]
    if parts == 1:
        return at[frequent[at + 1]]
    return at[frequent[at + 1] | (shard_of(phrase_keys(words, at + 1, trie.length), parts) != np.uint64(part))]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[bytes]]]:
    """Words of a few texts at a time, by language, with a break after each text."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for language, text in zip(batch.column("language"), batch.column("text"), strict=True):
            words = words_and_breaks(text.as_py())
            held[language.as_py()] += [*words, _BREAK]
            size += len(text.as_buffer())
            if size >= CHUNK_BYTES:
                yield held
                held, size = defaultdict(list), 0
    yield held


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each language's words, and all of them under the empty word."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for language, own in counts.items():
            own.pop(_BREAK, None)
            own[b""] = own.total()
            columns = [pa.array([language] * len(own)), pa.array(list(own), pa.binary()).cast(pa.string()), pa.array(word_keys(language, own).view(np.int64)), pa.array(list(own.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["language", "phrase", "key", "count"])

    for chunk in _chunks(batches):
        for language, words in chunk.items():
            counts[language].update(words)
        if sum(map(len, counts.values())) >= HELD_PHRASES:
            yield from counted()
            counts.clear()
    yield from counted()


def count_candidates(batches: Iterator[pa.RecordBatch], trie: Trie, part: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Count the candidates that go on from a trie's phrases, each with the key of its beginning and of its last word."""
    held: list[np.ndarray] = []

    def summed() -> np.ndarray:
        rows = np.concatenate(held, axis=1)
        _, first, place = np.unique(rows[0], return_index=True, return_inverse=True)
        counts = np.zeros(len(first), np.uint64)
        np.add.at(counts, place, rows[3])
        return np.concatenate([rows[:3, first], counts[None]])

    def counted(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(row.view(np.int64)) for row in rows[1:]], ["beginning", "word", "count"])

    for chunk in _chunks(batches):
        for language, texts in chunk.items():
            words = word_keys(language, texts)
            at = candidate_places(words, trie, part, parts)
            beginnings, last = phrase_keys(words, at, trie.length), words[at + trie.length]
            keys, first, counts = np.unique(extended(beginnings, last), return_index=True, return_counts=True)
            held.append(np.stack([keys, beginnings[first], last[first], counts.astype(np.uint64)]))
        if sum(rows.shape[1] for rows in held) >= HELD_PHRASES:
            held = [summed()]
            if held[0].shape[1] >= HELD_PHRASES // 2:
                yield counted(held[0])
                held = []
    if held:
        yield counted(summed())


def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the keys of phrases that are given by their beginning and last word."""
    for batch in batches:
        beginnings, words = (batch.column(c).to_numpy().view(np.uint64) for c in ("beginning", "word"))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(extended(beginnings, words).view(np.int64))], [*batch.schema.names, "key"])


def _part(parts: int) -> Column:
    """The trie that a phrase belongs to; the same as ``shard_of``."""
    return F.shiftrightunsigned(F.shiftrightunsigned("key", 32) * F.lit(parts).cast("long"), 32)


def longer_phrases(docs: DataFrame, phrases: DataFrame, words: DataFrame, least_count: int, trie_phrases: int) -> DataFrame | None:
    """Frequent phrases that have one word more than ``phrases``, or None if there can't be any."""
    total = phrases.count()
    if not total:
        return None
    parts, frequent = -(-total // trie_phrases), None
    for part in range(parts):
        own = phrases.where(_part(parts) == part).select("words").toArrow()["words"].combine_chunks()  # about trie_phrases rows
        if not len(own):
            continue
        trie = docs.sparkSession.sparkContext.broadcast(Trie(own.flatten().to_numpy().view(np.uint64).reshape(len(own), -1)))
        counted = docs.mapInArrow(functools.partial(_count_with, trie, part, parts), "beginning long, word long, count long")
        # A candidate is counted by the one trie that holds its beginning, so these counts are whole.
        counted = stored(counted.groupBy("beginning", "word").agg(F.sum("count").alias("count")).where(F.col("count") >= least_count).mapInArrow(
            with_keys, "beginning long, word long, count long, key long"), "candidates")
        trie.unpersist()
        frequent = counted if frequent is None else frequent.union(counted)
    before = phrases.select(F.col("key").alias("beginning"), "language", "words", F.col("phrase").alias("start"))
    last = words.select(F.col("key").alias("word"), F.col("phrase").alias("end"))
    named = frequent.join(before, "beginning").join(last, "word")
    return stored(named.select("language", F.concat_ws(" ", "start", "end").alias("phrase"), "key", F.array_append("words", F.col("word")).alias("words"), "count"), "phrases")


def _count_with(trie: Broadcast, part: int, parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return count_candidates(batches, trie.value, part, parts)


def frequent_phrases(df: DataFrame, text: str = "text", language: str = "lang", least_count: int = LEAST_COUNT, longest: int = LONGEST,
                     trie_phrases: int = TRIE_PHRASES) -> tuple[DataFrame, DataFrame]:
    """Every language's words and phrases that occur ``least_count`` times, and its number of words.

    The first table has language, phrase (its words joined by spaces), size (in
    words) and count; the second has language and n.
    """
    docs = df.select(F.coalesce(F.col(language).cast("string"), F.lit(NO_LANGUAGE)).alias("language"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    counts = docs.mapInArrow(count_words, "language string, phrase string, key long, count long")
    counts = stored(counts.groupBy("language", "phrase", "key").agg(F.sum("count").alias("count")).where(F.col("count") >= least_count), "words")
    words = counts.where("phrase <> ''").withColumn("words", F.array("key"))
    found, level = words.withColumn("size", F.lit(1)), words
    for size in range(2, longest + 1):
        level = longer_phrases(docs, level, words, least_count, trie_phrases)
        if level is None:
            break
        found = found.unionByName(level.withColumn("size", F.lit(size)))
    return found.select("language", "phrase", "size", "count"), counts.where("phrase = ''").select("language", F.col("count").alias("n"))


def collocations(df: DataFrame, text: str = "text", language: str = "lang", top: int = 2000, least_count: int = LEAST_COUNT, longest: int = LONGEST,
                 trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of two words or more in each language, by how much likelier they are than chance.

    Cut in two, a phrase with count a scores 1000 * a * n / (l * r), where l and
    r count its parts and n all words. Its lowest cut counts, the first of equal
    ones. A phrase is left out if a longer one occurs as often and so explains it.
    Phrases never cross ``. , ; : ! ?`` or the end of a line or text. A-Z are
    folded. Null texts have no words; a null language is ``und``.

    Returns language, rank, phrase, a, l, r, n and score; no rows for an empty table.
    """
    phrases, totals = frequent_phrases(df, text, language, least_count, longest, trie_phrases)
    candidates = phrases.where("size > 1")
    words = F.split("phrase", " ")
    inner = F.explode(F.array(*(F.array_join(F.slice(words, start, F.col("size") - 1), " ") for start in (1, 2))))
    explained = candidates.where("size > 2").select("language", inner.alias("phrase"), "count").groupBy("language", "phrase").agg(F.max("count").alias("longer"))
    candidates = candidates.join(explained, ["language", "phrase"], "left").where("longer IS NULL OR longer < count")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": F.array_join(F.slice(words, 1, F.col("cut")), " "), "right": F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " ")})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("language", F.col("phrase").alias(side), F.col("count").alias(name)), ["language", side])
    scored = cuts.join(totals, "language").withColumn("score", F.expr(
        "((1000 * count) :: decimal(19, 0) * n :: decimal(19, 0)) div (l :: decimal(19, 0) * r :: decimal(19, 0))"))
    lowest = scored.groupBy("language", "phrase", "count", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("c"))
    order = Window.partitionBy("language").orderBy(F.desc("c.score"), F.desc("count"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "language", F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"), "c.l", "c.r", "n", "c.score")
