"""Join of near-duplicate texts by the Jaccard similarity of their word shingles.

Two similar texts agree on some of their first shingles in any order that all
texts share. Rare shingles come first in that order, so that few texts meet by
chance. The index takes a rare shingle by itself. Frequent ones are dealt into
classes by hash and indexed in pairs of the same class: each text's beginning is
extended by one shingle for each class, after which similar texts share one more
there than there are classes, so either one of them is rare or two form a pair.
Longer texts have more classes, so that their pairs grow with their length only.

Texts that meet under a key first compare their beginnings, extended further:
similar texts must share SHARED shingles there, which sets texts apart that only
have a passage in common. Those that pass form candidate groups, in which whole
shingle sets are compared. Both comparisons run on blocks of bounded size, so no
large group meets in a task. Texts that are already connected aren't compared
again, and all others are, so the groups are those of a comparison of all pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from martlake.llm.components import connected_components
from martlake.llm.storage import stored
from martlake.llm.words import mixed, window_hashes, word_hashes

#: Slots of the table that counts shingles by hash. Its size is fixed; a shared slot only affects the order.
SLOTS = 1 << 20
COUNT_PARTS = 64
COLUMNS = 4096
#: A shingle is frequent if its slot counts this many times the mean.
FREQUENT = 4
#: Texts and shingles of a block, which one task compares with another block at most.
BLOCK_TEXTS, BLOCK_SHINGLES = 1_000, 2_000_000
#: Texts of a block for each pivot that they are compared with.
PIVOT_SHARE = 50
#: Shingles that two similar texts must share in their extended beginnings.
SHARED = 20
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a text of fewer words is one shingle, one without words has none."""
    words = word_hashes(text, lower=True)
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def needed(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of n must share with any set it is alike to."""
    return -(-percent * n // 100)


def index_keys(own: np.ndarray, counts: np.ndarray, frequent_at: float, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which a set of shingles is filed, and its extended beginning.

    ``counts`` holds the counts of all slots; a shingle is frequent from
    ``frequent_at`` on. Sets that are alike by ``percent`` or more share a key.
    """
    n = len(own)
    if n < 2:
        return np.empty(0, np.uint64), own  # only an equal set is alike
    slots = counts[own & np.uint64(SLOTS - 1)]
    order, least = np.lexsort((own, slots)), n - needed(n, percent)
    keys = []
    # A similar set may be larger, and reach the next power of two: such sets are filed as if they did, too.
    for length in {n.bit_length(), (100 * n // percent).bit_length()}:
        classes = pair_classes(length, percent)
        indexed = order[: least + 1 + classes]
        frequent = slots[indexed] > frequent_at
        keys.append(mixed(own[indexed[~frequent]]))
        common = np.sort(own[indexed[frequent]])
        of_class = (common >> np.uint64(32)) % np.uint64(classes)
        for members in (common[of_class == c] for c in range(classes if len(common) > 1 else 0)):
            a, b = np.triu_indices(len(members), 1)
            keys.append(mixed(members[a] * _PAIR + members[b]))
    return np.unique(np.concatenate(keys)), own[order[: least + SHARED]]


def pair_classes(length: int, percent: int) -> int:
    """Classes for the frequent shingles of sets whose size has ``length`` binary digits: one for about eight shingles of a beginning."""
    return 1 + ((100 - percent) << length) // 1600


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common; right for sets of distinct elements."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    again = counts[element] > 1
    column, owner = (np.cumsum(counts > 1) - 1)[element[again]], owner[again]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        present = np.zeros((len(sets), COLUMNS), np.float32)
        present[owner[part], column[part] - start] = 1
        common += present @ present.T
    return common


def may_link(beginnings: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be alike, by their sizes and extended beginnings. Never rules out two that are."""
    least = np.minimum(SHARED, np.maximum.outer(needed(sizes, percent), needed(sizes, percent)))
    near = 100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)
    return near & (shared_counts(beginnings) >= least)


def alike(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have a Jaccard similarity of ``percent`` hundredths or more."""
    common, sizes = shared_counts(sets), np.array([len(s) for s in sets])
    return 100 * common.astype(np.int64) >= percent * (np.add.outer(sizes, sizes) - common.astype(np.int64))


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """As few links as connect all that the given ones connect."""
    waiting, found = np.ones(len(linked), bool), []
    for start in range(len(linked)):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & waiting)
            waiting[new] = False
            found += [(at, other) for other in new.tolist()]
            reached += new.tolist()
    return found


def slot_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many texts have a shingle in each slot, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            found = [shingles(text, size) for text in batch.column("text").to_pylist()]
            total += np.bincount((np.concatenate([np.empty(0, np.uint64), *found]) & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        yield pa.record_batch({"part": np.arange(COUNT_PARTS), "counts": pa.array([p.tobytes() for p in np.split(total.astype(np.uint32), COUNT_PARTS)], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(SLOTS // COUNT_PARTS, np.uint64)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_py(), np.uint32)
        return pa.table({"part": table["part"][:1], "counts": pa.array([np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()], pa.binary())})

    parts = docs.select("text").mapInArrow(count, "part long, counts binary").groupBy("part").applyInArrow(add, "part long, counts binary").collect()  # SLOTS numbers in all
    return np.concatenate([np.frombuffer(r["counts"], np.uint32) for r in sorted(parts)]) if parts else np.zeros(SLOTS, np.uint32)


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets are linked, directly or through others.

    Two texts link when their sets of ``size``-word shingles, with A-Z in lower
    case, have a Jaccard similarity of at least ``percent`` hundredths. Returns
    one row per row of ``df``: doc_id, n_shingles and component_id, the smallest
    id in the group. Texts without words link with nothing. Equal sets are
    compared once. Rows without an id count as copies but never name a group,
    unless no row of it has one. Ids are integers.
    """
    spark = df.sparkSession
    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    counts = spark.sparkContext.broadcast(slot_counts(docs, size))  # SLOTS numbers

    frequent_at = FREQUENT * (float(counts.value.mean()) + 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, size) for t in batch.column("text").to_pylist()]
            filed = [index_keys(s, counts.value, frequent_at, percent) for s in sets]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "node": pa.array([_node(s) for s in sets], pa.int64()), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "keys": pa.array([k.view(np.int64) for k, _ in filed], pa.list_(pa.int64())), "beginning": pa.array([b.tobytes() for _, b in filed], pa.binary())})

    rows = stored(docs.mapInArrow(read, "doc_id long, node long, n_shingles long, keys array<long>, beginning binary"), "shingle-keys")
    firsts = rows.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"))
    candidates = stored(_candidates(rows, percent), "candidates")
    linked = _verified(docs, candidates.join(firsts, "node"), size, percent)
    named = firsts.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = named.select("node", "root").join(names, "root").select("node", "component_id")
    rows = rows.select("doc_id", "node", "n_shingles")
    return rows.join(component, "node").select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _blocks(texts: Column, elements: Column) -> Column:
    """Blocks that hold so many texts with so many shingles."""
    return F.greatest(F.ceil(texts / BLOCK_TEXTS), F.ceil(elements / BLOCK_SHINGLES))


def _in_own_block(members: DataFrame, large: DataFrame, rows: int) -> DataFrame:
    """Every member once, to be compared with the others of its block. Groups of one block share tasks."""
    dealt = members.join(large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    pair = F.xxhash64("group", F.pmod(F.xxhash64("node"), F.col("blocks")))
    task = F.when(F.col("blocks") > 1, pair).otherwise(F.pmod(pair, F.lit(rows // BLOCK_TEXTS + 1)))
    return dealt.select(pair.alias("pair"), task.alias("task"), "node", "n_shingles", "data")


def _with_pivots(members: DataFrame, large: DataFrame, links: DataFrame) -> DataFrame:
    """Every member of the large groups, to be compared with the pivots of its group.

    Pivots are the members with most links so far, such as the original of many edited
    copies. A block receives one for every PIVOT_SHARE texts of its own, and one at least.
    """
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    ranked = members.select("group", "node").join(large, "group").join(degrees, "node")
    place = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("degree"), "node"))
    most = BLOCK_TEXTS // PIVOT_SHARE + 1
    pivots = ranked.withColumn("place", place).where(F.col("place") <= most).where(F.col("place") <= F.ceil(F.col("texts") / F.col("blocks") / PIVOT_SHARE))
    dealt = members.join(large, "group").join(pivots.select("group", "node", "place"), ["group", "node"], "left")
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")))
    dealt = dealt.withColumn("block", F.explode(F.when(F.col("place").isNotNull(), every).otherwise(own)))
    pair = F.xxhash64("group", "block")
    return dealt.select(pair.alias("pair"), pair.alias("task"), "node", "n_shingles", "data")


def _still_apart(members: DataFrame, large: DataFrame, components: DataFrame) -> DataFrame:
    """Members of large groups with a row for every comparison that could still join two components.

    Members of a group's largest component need no comparison with each other, so they only
    meet the blocks of the rest. A group that is one component has no rows.
    """
    known = members.join(large.select("group"), "group").join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = known.groupBy("group", "root").agg(F.count("*").alias("texts"), F.sum(F.length("data") / 8).alias("elements"))
    main = F.max(F.struct("texts", "elements", "root"))
    parts = parts.groupBy("group").agg(F.sum("texts").alias("texts"), F.sum("elements").alias("elements"), main.alias("main")).where("texts > main.texts")
    rest = _blocks(F.col("texts") - F.col("main.texts"), F.col("elements") - F.col("main.elements"))
    parts = parts.select("group", F.col("main.root").alias("main"), _blocks(F.col("main.texts"), F.col("main.elements")).alias("first"), rest.alias("rest"))
    in_main, place = F.col("root") == F.col("main"), F.xxhash64("node")
    own = F.when(in_main, F.pmod(place, F.col("first"))).otherwise(F.col("first") + F.pmod(place, F.col("rest")))
    others = F.sequence(F.when(in_main, F.col("first")).otherwise(F.lit(0)), F.col("first") + F.col("rest") - 1)
    dealt = known.join(parts, "group").withColumn("own", own).withColumn("other", F.explode(others))
    pair = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    return dealt.select(pair.alias("pair"), pair.alias("task"), "node", "n_shingles", "data")


def _joined_in_groups(members: DataFrame, rows: int, group: str, data: str, linked: Callable[[list[np.ndarray], np.ndarray], np.ndarray]) -> DataFrame:
    """Components of the links within the groups of ``members``, a table of about ``rows`` rows.

    Groups of more than one block are compared in three steps: within blocks, with a few
    pivots, and at last whatever these links left apart. So the rows compared for a group
    of near copies grow with its size, and still no link between components is missed.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("pair")
        edges = np.flatnonzero(np.diff(table["pair"].to_numpy())) + 1
        nodes, sizes = table["node"].to_numpy(), table["n_shingles"].to_numpy()
        sets = [np.frombuffer(value, np.uint64) for value in table["data"].to_pylist()]
        found = [np.empty((0, 2), np.int64)]
        for start, stop in itertools.pairwise([0, *edges.tolist(), len(nodes)]):
            links = spanning_links(linked(sets[start:stop], sizes[start:stop]))
            found += [nodes[start + np.array(links)]] if links else []
        a, b = np.concatenate(found).T
        return pa.table({"a": a, "b": b})

    def links_of(dealt: DataFrame) -> DataFrame:
        return stored(dealt.groupBy("task").applyInArrow(compare, "a long, b long"), "links")

    members = members.select(F.col(group).alias("group"), "node", "n_shingles", F.col(data).alias("data"))
    sizes = members.groupBy("group").agg(F.count("*").alias("texts"), F.sum(F.length("data") / 8).alias("elements"))
    large = stored(sizes.select("group", "texts", _blocks(F.col("texts"), F.col("elements")).alias("blocks")).where("blocks > 1"), "large-groups")
    links = links_of(_in_own_block(members, large, rows))
    if large.isEmpty():
        return connected_components(links)
    members = stored(members.join(F.broadcast(large.select("group")), "group", "left_semi"), "large-members")  # read several times
    links = links.union(links_of(_with_pivots(members, large, links)))
    components = connected_components(links)
    rest = links_of(_still_apart(members, large, components))
    return components if rest.isEmpty() else connected_components(components.select(F.col("node").alias("a"), F.col("root").alias("b")).union(rest))


def _candidates(rows: DataFrame, percent: int) -> DataFrame:
    """Groups of texts that are connected by sharing a key and maybe being alike."""
    filed = rows.where("n_shingles > 1").select("node", "n_shingles", F.explode("keys").alias("key")).distinct()
    shared = filed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a <> z").select("key")
    # Similar sets are of similar size: their size classes are equal or neighbours.
    size_class = F.floor(F.log("n_shingles") / (1.001 * math.log(100 / percent)))
    sized = filed.join(shared, "key").select("node", "key", F.explode(F.array(size_class, size_class + 1)).alias("class"))
    sized = stored(sized.select("node", F.xxhash64("key", "class").alias("key")), "shared-keys")
    meeting = sized.groupBy("key").agg(F.count("*").alias("texts"), F.bit_xor(F.xxhash64("node")).alias("who")).where("texts > 1")
    meeting = meeting.groupBy("who", "texts").agg(F.min("key").alias("key")).select("key")  # one key for the same texts
    own = rows.select("node", "n_shingles", "beginning").dropDuplicates(["node"])
    members = stored(sized.join(meeting, "key"), "meetings")
    return _joined_in_groups(members.join(own, "node"), members.count(), "key", "beginning", lambda sets, sizes: may_link(sets, sizes, percent))


def _verified(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Groups of texts that are alike by their whole sets, within the candidate groups."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, size) for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"node": pa.array([_node(s) for s in sets], pa.int64()), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    # One text stands for all with its set. Where no row of a set has an id, it is found among the rows without one.
    first = members.select("first_id").distinct()
    wanted = docs.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    sets = stored(wanted.select("text").mapInArrow(sets_of, "node long, shingles binary").dropDuplicates(["node"]), "candidate-sets")

    return _joined_in_groups(members.join(sets, "node"), sets.count(), "root", "shingles", lambda found, _: alike(found, percent))


def _node(own: np.ndarray) -> int:
    """Identifies a set of shingles."""
    return xxh3_64_intdigest(own.tobytes()) - (1 << 63)


def without_near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Only the document with the smallest id of every group of near duplicates, with unchanged columns.

    Rows that share an id stay or go together; rows without an id stay.
    """
    dropped = near_duplicates(df, doc_id, text, size, percent).where("doc_id <> component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return df.join(dropped, doc_id, "left_anti").select(*df.columns)
