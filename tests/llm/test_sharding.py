"""Documents dealt into shards of nearly equal bytes."""

from collections import defaultdict

from martlake.llm.sharding import fill_in_order, shard_documents
from tests.llm.tables import ODD_TEXTS, documents, text


def checked(out: list, rows: list[tuple], shards: int) -> dict:
    """Every row is dealt once and slots have no gaps; returns the texts of each shard."""
    assert sorted((r["doc_id"] or -1, r["text"] or "") for r in out) == sorted((i or -1, t or "") for i, t in rows)
    slots, found = defaultdict(list), defaultdict(list)
    for r in out:
        slots[r["shard"]].append(r["slot"])
        found[r["shard"]].append(r["text"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    return found


def test_shards_are_even_and_copies_stay_together(spark):
    groups = [text(30, 10_000 + g) for g in range(40)]
    rows = list(enumerate([*(text(5 + i % 60, i) for i in range(6000)), *(g for g in groups for _ in range(25)), *[text(40, 1)] * 2500]))
    found = checked(shard_documents(documents(spark, rows), 6).collect(), rows, 6)
    sizes = [sum(len(t.encode()) + 8 for t in found[s]) for s in range(6)]
    assert max(sizes) < 1.03 * sum(sizes) / 6 and min(sizes) > 0.97 * sum(sizes) / 6
    assert all(sum(g in texts for texts in found.values()) == 1 for g in groups)
    # The largest group holds more bytes than two shards have.
    assert 3 <= sum(text(40, 1) in texts for texts in found.values()) <= 4


def test_odd_rows_and_an_empty_table(spark):
    rows = [*enumerate(ODD_TEXTS), (None, "x"), (3, "x"), (3, "x"), (None, None)]
    df = documents(spark, rows).selectExpr("doc_id", "text", "7 as Slot", "doc_id as range", "text as row")
    out = shard_documents(df, 4)
    assert out.columns == ["doc_id", "text", "range", "row", "shard", "slot"]
    checked(out.collect(), rows, 4)
    assert shard_documents(documents(spark, []), 4).count() == 0


def test_parts_go_where_their_middle_lies():
    assert fill_in_order([4, 4, 4, 1, 1], [7.0, 0.0, 7.0]) == [0, 0, 2, 2, 2]
    assert fill_in_order([5], [1.0, 1.0]) == [1]
