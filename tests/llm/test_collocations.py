"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from martlake.llm.collocations import Trie, collocations
from tests.llm.tables import ODD_TEXTS, words

LEAST = 12


def plain_collocations(rows: list[tuple], top: int) -> list[tuple]:
    """The same result from counts of every phrase in memory."""
    out = []
    for lang in {r[2] or "und" for r in rows}:
        counts = Counter()
        for _, value, own, *_ in rows:
            if (own or "und") == lang:
                lower = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
                for piece in re.split(r"[.,;:!?\n-\r]", lower):
                    w = re.findall(r"[^ \t]+", piece)
                    counts.update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
        n = sum(c for p, c in counts.items() if len(p) == 1)
        found = []
        for phrase, a in counts.items():
            longer = (q for q, c in counts.items() if c >= a and len(q) > len(phrase) and any(q[i : i + len(phrase)] == phrase for i in range(len(q))))
            if len(phrase) > 1 and a >= LEAST and not any(longer):
                cuts = [(1000 * a * n // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.append((" ".join(phrase), a, counts[phrase[:k]], counts[phrase[k:]], n, score))
        found.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        out += [(lang, i + 1, *r) for i, r in enumerate(found[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    deal, vocabulary = random.Random(1), [*words(12, 1), "é", "Ünï", "A", "\x00", "a\x1cb"]
    phrases = [" ".join(deal.choices(vocabulary, k=deal.randint(2, 6))) for _ in range(6)]
    made = []
    for i in range(160):
        parts = [deal.choice(phrases) if deal.random() < 0.4 else deal.choice(vocabulary) for _ in range(25)]
        made.append((i, "".join(p + deal.choice([" ", "  ", "\t", " ", " ", ". ", "\n"]) for p in parts), deal.choice(["en", "en", "de", None])))
    return made + [(1000 + i, t, "en") for i, t in enumerate(ODD_TEXTS)] + [(2000, "b b b b b b b b b b b b b b b b b b b b", "de")]


@pytest.mark.parametrize("trie_phrases", [200_000, 5])
def test_collocations_equal_a_plain_count(spark, rows, trie_phrases):
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, lang string, phrase int, language int")
    out = collocations(df, top=30, least_count=LEAST, trie_phrases=trie_phrases).collect()
    assert sorted(map(tuple, out)) == plain_collocations(rows, 30)


def test_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_trie_finds_its_phrases_only():
    deal = np.random.default_rng(5)
    text = deal.integers(1, 700, 30_000).astype(np.uint64)
    at = deal.choice(len(text) - 3, 4000, replace=False)
    phrases = np.unique(np.stack([text[at + i] for i in range(3)], axis=1), axis=0)
    known = set(map(tuple, phrases.tolist()))
    expected = [i for i in range(len(text) - 2) if tuple(text[i : i + 3].tolist()) in known]
    assert Trie(phrases).begins(text).tolist() == expected and Trie(phrases).begins(text[:2]).tolist() == []
