"""Operators that compare texts with each other, against plain versions of themselves."""

import itertools
import random

import numpy as np
import pytest

from martlake.llm import jaccard_join, repeated_passages
from martlake.llm.components import connected_components
from tests.llm.tables import ODD_TEXTS, documents, text, words


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 140)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def edited(base: list[str], edits: int, seed: int) -> str:
    deal, own = random.Random(seed), list(base)
    for i in deal.sample(range(len(own)), edits):
        own[i] = f"edit{seed}x{i}"
    return " ".join(own)


def plain_groups(rows: list[tuple], size: int, percent: int) -> dict:
    sets = {}
    for doc_id, value in rows:
        w = (value or "").lower().split()
        sets[doc_id] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    base, short, passage = words(150, 1), words(12, 2), text(60, 3)
    texts = [edited(base, i % 5, i) for i in range(60)] + [edited(short, i % 2, i) for i in range(12)]
    texts += [f"{text(40 + i, i)} {passage}" for i in range(20)] + ["a b", "A  b", "c", "c", "", " ", " ".join(base).upper()]
    rows = list(enumerate(texts))
    for size, percent in ((3, 90), (5, 80)):
        found = jaccard_join.near_duplicates(documents(spark, rows), size=size, percent=percent).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain_groups(rows, size, percent)


def test_groups_of_many_blocks_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 12)
    base, other = words(120, 1), words(120, 4)
    hub = [" ".join(base), *(edited(base, 2, i) for i in range(60))]  # alike to the original, mostly not to each other
    chain = [" ".join(words(3 * i, 5)[-3 * i :] + other[3 * i :]) for i in range(30)]
    mixed = [" ".join(base[:60] + words(60, 10 + i % 9)[:59] + [f"own{i}"]) for i in range(70)]  # nine groups with half a text in common
    rows = list(enumerate(hub + chain + mixed))
    random.Random(3).shuffle(rows)
    for size, percent in ((3, 90), (5, 80)):
        found = jaccard_join.near_duplicates(documents(spark, rows), size=size, percent=percent).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain_groups(rows, size, percent)


@pytest.mark.parametrize("original", [True, False])
def test_comparisons_grow_with_a_group_of_near_copies(spark, monkeypatch, original):
    """Copies that are alike to their original only, or all to each other."""
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 100)
    tasks, deal = [], np.random.default_rng(1)
    for step in ("_in_own_block", "_with_pivots", "_still_apart"):
        def watched(*given, plain=getattr(jaccard_join, step)):
            dealt = plain(*given)
            tasks.append([r["count"] for r in dealt.groupBy("task").count().collect()])
            return dealt
        monkeypatch.setattr(jaccard_join, step, watched)
    base, lost = np.arange(1000, dtype=np.uint64), 80 if original else 20
    sets = [base, *(np.sort(deal.permutation(base)[lost:]) for _ in range(1999))]
    rows = [(i, 0, len(own), own.tobytes()) for i, own in enumerate(sets)]
    members = spark.createDataFrame(rows, "node long, root long, n_shingles long, data binary")
    found = jaccard_join._joined_in_groups(members, len(rows), "root", "data", lambda s, _: jaccard_join.alike(s, 90))
    assert {r["node"]: r["root"] for r in found.collect()} == dict.fromkeys(range(2000), 0)
    assert max(map(max, filter(None, tasks))) <= 200 and sum(map(sum, tasks)) <= 3 * len(rows)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS) if t is None or t.isascii()] + [(90, "same text here"), (None, "same text here"), (95, "same text here"), (95, "same text here")]
    df = documents(spark, [(i, t, i) for i, t in rows], "doc_id long, text string, component_id long")
    assert jaccard_join.near_duplicates(df).count() == len(rows)
    kept = jaccard_join.without_near_duplicates(df)
    assert kept.columns == df.columns and sorted(r["doc_id"] or -1 for r in kept.where("text = 'same text here'").collect()) == [-1, 90]
    assert jaccard_join.near_duplicates(df.limit(0)).count() == 0


def test_long_passages_are_found_and_later_copies_cut(spark):
    passage, just, below = text(80, 1), text(50, 2), text(49, 3)
    rows = [(5, f"{text(30, 10)} {passage} {text(20, 11)}"), (2, f"{text(45, 12)} {passage}"), (9, f"{just}\n{text(70, 13)}"), (7, f"{text(5, 14)} {just}"),
            (11, f"{below} {text(30, 15)}"), (12, f"{text(33, 16)} {below}"), (20, f"{passage} {text(9, 17)} {passage}"), *((30 + i, t) for i, t in enumerate(ODD_TEXTS))]
    found = {(r["doc_id"], r["first_doc_id"], r["start"], r["stop"]) for r in repeated_passages.repeated_passages(documents(spark, rows)).collect()}
    assert found == {(5, 2, 30, 110), (9, 7, 0, 50), (20, 2, 0, 80), (20, 2, 89, 169)}
    df = documents(spark, [(i, t, 1) for i, t in rows], "doc_id long, text string, made_text int")
    cut = {r["doc_id"]: r["text"] for r in repeated_passages.without_repeated_passages(df).collect()}
    expected = dict(rows) | {5: f"{text(30, 10)} {text(20, 11)}", 9: text(70, 13), 20: f"{text(9, 17)} "}
    assert cut == expected
    assert repeated_passages.repeated_passages(df.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("frequent_at", [-1.0, 3.0, 9.0])
def test_similar_sets_of_any_size_share_a_key(percent, frequent_at):
    deal = np.random.default_rng(percent)
    counts = deal.integers(0, 8, jaccard_join.SLOTS).astype(np.uint32)
    for size in [2, 3, 9, 31, 32, 33, 60, 127, 128, 129, 250, 700, 1023, 1030, 4000, 9000]:
        for _ in range(20):
            own = np.unique(deal.integers(0, 2**64, size, np.uint64))
            lost = int(deal.integers(0, (100 - percent) * size // 100 + 1))
            added = (100 * (size - lost) - percent * size) // percent  # as many as the similarity allows
            other = np.unique(np.concatenate([deal.permutation(own)[lost:], deal.integers(0, 2**64, added, np.uint64)]))
            keys, _ = jaccard_join.index_keys(own, counts, frequent_at, percent)
            assert len(keys) < 40 + 4 * size
            if lost or added:
                assert len(np.intersect1d(keys, jaccard_join.index_keys(other, counts, frequent_at, percent)[0]))
