"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents are labelled, so words get their labels first: a word is listed
when it, or its beginning, occurs in toxic documents far more often than chance
allows, and listed words of toxic documents are tagged toxic. The field learns
emission and transition weights from these tagged words. To score a text, its
forward-backward marginals at the listed words combine to the probability that
any of them is toxic, and words with high marginals are the offending spans.
"""

from __future__ import annotations

import functools
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.words import unused_name, window_hashes, word_hashes

#: Most labelled documents of each label that a model learns from; fewer toxic ones exist.
LEARNED_TOXIC, LEARNED_CLEAN = 2_500, 10_000
#: Of those, the documents whose tagged words train the field.
FIELD_DOCUMENTS = 600
SEGMENT = 128
#: Words that scoring, and learning, remember the features of; they bound the memory.
REMEMBERED, LEARNED_WORDS = 500_000, 50_000
WORD = re.compile(r"[^ \t-\r]+")
EDGE = re.compile(r"^\W+|\W+$")
TOXIC_AT = 0.3
STRONG_ODDS, WEAK_ODDS = math.log(60), math.log(15)


def word_features(word: str) -> set[str]:
    """The bare lower-case word and its beginnings, which inflected forms share."""
    bare = EDGE.sub("", word).lower()
    return {bare, *(f"{bare[:n]}*" for n in (4, 5, 6) if len(bare) > n)} if bare else set()


def listed_features(texts: list[str], toxic: list[int]) -> dict[str, float]:
    """Log-odds of the features that mark toxic documents.

    Features that clean documents hardly ever have come first. Others must then
    explain toxic documents that have none of those, so that words which merely
    keep toxic company, or fill copies of one toxic text, aren't listed.
    """
    numbers: defaultdict[str, int] = defaultdict(lambda: len(numbers))
    features = functools.lru_cache(maxsize=LEARNED_WORDS)(lambda word: [numbers[f] for f in word_features(word)])
    # Near copies mostly agree on their smallest hash of three words; one text speaks for all that do.
    smallest = [int(min(window_hashes(word_hashes(text.encode()), 3), default=i)) for i, text in enumerate(texts)]
    apart = dict(zip(smallest, zip(texts, toxic, strict=True), strict=True))
    found = [np.fromiter(set().union(*map(features, set(WORD.findall(text)))), np.int32) for text, _ in apart.values()]
    labels = np.array([label == 1 for _, label in apart.values()], bool)
    strong = _telling(found, labels, len(numbers), STRONG_ODDS)
    unexplained = np.array([np.isnan(strong[own]).all() for own in found], bool)
    weak = _telling([own for own, left in zip(found, unexplained, strict=True) if left], labels[unexplained], len(numbers), WEAK_ODDS)
    odds = np.where(np.isnan(weak), strong, weak)
    return {feature: float(odds[i]) for feature, i in numbers.items() if not np.isnan(odds[i])}


def _telling(found: list[np.ndarray], toxic: np.ndarray, features: int, least: float) -> np.ndarray:
    """Per feature, its log-odds if they are at least ``least`` and chance wouldn't give even one such feature; else NaN."""
    n1, n0 = int(toxic.sum()), int((~toxic).sum())
    if not (n1 and n0):
        return np.full(features, np.nan)
    a, b = (np.bincount(np.concatenate([own for own, t in zip(found, toxic, strict=True) if t == label]), minlength=features) for label in (True, False))
    odds = np.log((a + 0.5) / (n1 + 1)) - np.log((b + 0.5) / (n0 + 1))
    both = np.maximum(a + b, 1) / (n1 + n0)  # compare the likelihood with that under the common share of toxic documents
    surprise = a * np.log(np.maximum(a, 1) / n1 / both) + b * np.log(np.maximum(b, 1) / n0 / both)
    tested = np.count_nonzero(a + b)
    return np.where((odds >= least) & (surprise > np.log(10 * max(tested, 1))), odds, np.nan)


@dataclass
class ToxicityField:
    """Two tags, 0 clean and 1 toxic. Clean words and staying clean weigh 0; all other weights are learned."""

    listed: dict[str, float]
    #: Of tag 1: at other words, at listed words, per unit of log-odds; of the steps 0 to 1, 1 to 0 and 1 to 1.
    weights: np.ndarray = field(default_factory=lambda: np.array([-6.0, 1.0, 0.3, 0.0, 0.0, 0.0]))

    def __post_init__(self) -> None:
        self._odds: dict[str, float] = {}
        self._gap = functools.lru_cache(maxsize=4096)(self._gap_steps)

    def __getstate__(self) -> dict:
        return {"listed": self.listed, "weights": self.weights}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def odds(self, words: list[str]) -> list[float]:
        """Log-odds of every word; 0 if it isn't listed."""
        known = self._odds
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = max((self.listed.get(f, 0.0) for f in word_features(word)), default=0.0)
        return list(map(known.__getitem__, words))

    def _steps(self) -> np.ndarray:
        return np.exp(np.array([[0.0, self.weights[3]], [self.weights[4], self.weights[5]]]))

    def _gap_steps(self, others: int) -> np.ndarray:
        """Summed weights of all ways through a run of words that aren't listed, from the tag before to the tag after."""
        steps = self._steps()
        through = steps * np.array([1.0, math.exp(self.weights[0])])
        power = np.linalg.matrix_power(through / max(abs(np.linalg.eigvals(through))), others)
        power = power @ steps
        return power / power.max()

    def marginals(self, odds: list[float]) -> tuple[list[int], np.ndarray]:
        """Places of the listed words of a text, and the probability of tag 1 at each."""
        places = [i for i, x in enumerate(odds) if x]
        if not places:
            return places, np.empty(0)
        emit = [np.array([1.0, math.exp(min(50.0, self.weights[1] + self.weights[2] * odds[i]))]) for i in places]
        gaps = [self._gap(b - a - 1) for a, b in zip([-1, *places], [*places, len(odds)], strict=True)]
        forward, backward = [], [np.ones(2)]
        state = np.array([1.0, 0.0])
        for e, gap in zip(emit, gaps, strict=False):
            state = (state @ gap) * e
            state /= state.sum()
            forward.append(state)
        for e, gap in zip(emit[:0:-1], gaps[-2:0:-1], strict=True):
            state = gap @ (e * backward[-1])
            backward.append(state / state.sum())
        both = np.array(forward) * np.array(backward[::-1])
        return places, both[:, 1] / both.sum(axis=1)

    def fit(self, texts: list[str], toxic: list[int], rounds: int = 80) -> ToxicityField:
        """Learn the weights by maximum likelihood of the tags, over whole texts cut into segments."""
        rows = []
        for text, label in zip(texts, toxic, strict=True):
            odds = self.odds(WORD.findall(text))
            rows += [(odds[i : i + SEGMENT], label) for i in range(0, len(odds), SEGMENT)]
        if not rows:
            return self
        odds, inside = np.zeros((SEGMENT, len(rows))), np.zeros((SEGMENT, len(rows)))
        for i, (values, _) in enumerate(rows):
            odds[: len(values), i], inside[: len(values), i] = values, 1
        hit = odds > 0
        tags = (hit & (np.array([label for _, label in rows]) == 1)).astype(float)
        features = np.stack([(1 - hit) * inside, hit, odds])
        before = np.vstack([np.zeros(len(rows)), tags[:-1]])
        steps_seen = np.array([(inside * (1 - before) * tags).sum(), (inside * before * (1 - tags)).sum(), (inside * before * tags).sum()])
        seen = np.concatenate([(features * tags).sum(axis=(1, 2)), steps_seen])
        speed, total = np.zeros(6), inside.sum()
        square = np.zeros(6)
        for turn in range(1, rounds + 1):
            gradient = (seen - self._expected(features, inside)) / total - 1e-6 * self.weights
            speed, square = 0.8 * speed + 0.2 * gradient, 0.95 * square + 0.05 * gradient**2
            self.weights = self.weights + 0.15 * (speed / (1 - 0.8**turn)) / (np.sqrt(square / (1 - 0.95**turn)) + 1e-9)
        self._gap.cache_clear()
        return self

    def _expected(self, features: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Expected feature and step counts under the present weights, over all segments at once."""
        steps, length = self._steps(), inside.shape[0]
        emit = np.exp(np.clip(np.tensordot(self.weights[:3], features, 1), -50, 50))
        forward = np.zeros((length + 1, 2, inside.shape[1]))
        forward[0, 0] = 1
        for t in range(length):
            a = np.stack([forward[t, 0] + forward[t, 1] * steps[1, 0], (forward[t, 0] * steps[0, 1] + forward[t, 1] * steps[1, 1]) * emit[t]])
            forward[t + 1] = np.where(inside[t] > 0, a / a.sum(axis=0), forward[t])
        counts, after = np.zeros(6), np.ones((2, inside.shape[1]))
        for t in range(length - 1, -1, -1):
            ahead = np.stack([after[0], after[1] * emit[t]])
            pairs = forward[t][:, None] * steps[:, :, None] * ahead[None]
            pairs *= inside[t] / pairs.sum(axis=(0, 1))
            counts[:3] += (features[:, t] * pairs[:, 1].sum(axis=0)).sum(axis=1)
            counts[3:] += pairs[0, 1].sum(), pairs[1, 0].sum(), pairs[1, 1].sum()
            behind = np.stack([ahead[0] + steps[0, 1] * ahead[1], steps[1, 0] * ahead[0] + steps[1, 1] * ahead[1]])
            after = np.where(inside[t] > 0, behind / behind.sum(axis=0), after)
        return counts

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """Probability that a text is toxic, and its offending spans in characters."""
        places, toxic = self.marginals(self.odds(WORD.findall(text or "")))
        if not places:
            return 0.0, []
        bad = {p: float(m) for p, m in zip(places, toxic, strict=True) if m >= 0.5}
        spans = [{"start": w.start(), "stop": w.end(), "probability": bad[i]} for i, w in enumerate(WORD.finditer(text)) if i in bad] if bad else []
        return float(1 - np.prod(1 - toxic)), spans


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, toxic: int = LEARNED_TOXIC, clean: int = LEARNED_CLEAN) -> ToxicityField:
    """Learn a field from a bounded random sample of labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1); rows
    with nulls in these are left out. ``usable`` limits the labels by doc_id.
    Without labels of both kinds, nothing is listed and every score is 0.
    """
    known = labels.select("doc_id", "toxic").where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    if usable is not None:
        known = known.where(usable)
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order).limit(toxic).union(known.where("toxic = 0").orderBy(order).limit(clean))
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")  # at most toxic + clean rows
    rows = sorted(texts.select(order.alias("order"), "text", "toxic").collect())
    values, tags = [r["text"] for r in rows], [int(r["toxic"]) for r in rows]
    model = ToxicityField(listed_features(values, tags))
    return model.fit(values[:FIELD_DOCUMENTS], tags[:FIELD_DOCUMENTS])


def score_toxicity(df: DataFrame, model: ToxicityField, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Append a struct: score from 0 to 1, and spans (start, stop, probability) of the offending words.

    Null and empty texts score 0. Only the text is looked at, and no row moves.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # no larger than the sample it was learned from

    @F.pandas_udf("score double, spans array<struct<start: int, stop: int, probability: double>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.score(t) for t in texts], columns=["score", "spans"])

    return df.withColumn(name, scored(F.col(text)))


def without_toxic(df: DataFrame, model: ToxicityField, text: str = "text", at: float = TOXIC_AT) -> DataFrame:
    """Only the rows whose text scores below ``at``, with unchanged columns."""
    name = unused_name(df, "toxicity")
    return score_toxicity(df, model, text, name).where(F.col(name)["score"] < at).drop(name)
