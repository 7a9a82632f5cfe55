"""Main text of web pages.

Elements tell most of a page apart: what stands in an article is text, and
menus, footers, forms, adverts, comments and the like are not. What else a host
repeats on its pages shows in their texts. The texts of all its pages form one
token stream, whose suffixes are sorted, so that equal beginnings become
neighbours, and a beginning that many of the host's pages have is boilerplate.
Tokens under such a run go. All others stay, also those that a few pages share,
as prose has common phrases and quotes. An article only loses whole blocks that
nearly all pages of its host have, such as a call to subscribe, and none if much
of it is repeated, as copies of articles and common headings are text too.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from martlake.llm.storage import stored
from martlake.llm.url_rules import host_and_path
from martlake.llm.words import unused_name, word_hashes

#: Tokens that pages of a host must share in a row for the run to count as boilerplate.
RUN = 8
#: Share of a host's differing pages that must have the run, which are two pages at least.
SHARE = 0.3
#: An article with less than this share of the open text's length is a teaser.
TEASER = 0.25
#: The same share for runs inside articles, and how many pages that must be at least.
ARTICLE_SHARE, ARTICLE_PAGES = 0.8, 20
#: An article with more than this share of its words in such runs is a copy.
COPIED = 0.25
#: Characters of differing pages whose texts one task sorts together. Larger hosts are dealt into parts.
PART_CHARS = 16_000_000

#: What follows a tag's name. It stops at the next tag, so a page of unclosed tags is read once.
_INSIDE = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|textarea|select|iframe|object|svg|head|title)\b{_INSIDE}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*)({_INSIDE})>"
    r"|<[!?/][^<>]*+>", re.DOTALL | re.IGNORECASE)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article main body section div nav header footer aside form dialog menu ul ol table figure details blockquote button".split())
CHROME = frozenset("nav header footer aside form dialog menu button".split())
#: Names of elements that hold other texts than the page's own, which may be articles too.
OTHER_TEXTS = "ads?|adverts?|advertisements?|sponsor(?:ed)?|promo|comments?|replies|disqus|related|recommended"
#: A name that says that a page has such a part, or lacks it, like has-sidebar, doesn't count.
_ALONE = r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:{})(?:$|[\s_-])"
OTHER_NAMES = re.compile(_ALONE.format(OTHER_TEXTS), re.IGNORECASE)
CHROME_NAMES = re.compile(_ALONE.format(
    OTHER_TEXTS + "|banner|nav|navigation|navbar|menu|breadcrumbs?|header|masthead|footer|sidebar|cookies?|consent|notices?|alert|popup|modal"
    "|share|sharing|social|newsletter|subscribe|signup|login|search|complementary|contentinfo|widget|pagination|pager|skip"), re.IGNORECASE)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


def page_text(page: str | None) -> tuple[str, str]:
    """Text inside a page's articles, and text that is neither there nor in an element of another purpose.

    Articles that are short beside the open text are teasers: they are then part
    of it, and there is no article. Character references are decoded, white
    space becomes one space, and blocks follow each other after one space.
    """
    article, rest = page_blocks(page)
    return " ".join(article), " ".join(rest)


def page_blocks(page: str | None) -> tuple[list[str], list[str]]:
    """The two texts of ``page_text``, each as its blocks."""
    found: list[tuple[int, str | None]] = []  # pieces of text with their kind, and None between blocks
    # Open elements with their kind: 0 open page, 1 article, 2 layout of another purpose, by its names, 3 other purpose.
    open_elements: list[tuple[str, int]] = [("", 0)]
    open_names: Counter[str] = Counter()
    at = 0
    page = page or ""
    for tag in MARKUP.finditer(page):
        kind = open_elements[-1][1]
        if kind < 2 and tag.start() > at:
            found.append((kind, page[at : tag.start()]))
        at = tag.end()
        name = (tag[3] or "").lower()
        if name in INLINE:
            continue
        if kind < 2:
            found.append((kind, None))
        if name not in CONTAINERS or (tag[4] or "").endswith("/"):
            continue
        if tag[2]:
            while open_names[name]:
                closed, _ = open_elements.pop()
                open_names[closed] -= 1
                if closed == name:
                    break
        else:
            named = " ".join(a or b or c for a, b, c in NAMED.findall(tag[4])) if kind < 3 and "=" in tag[4] else ""
            open_elements.append((name, 3 if kind == 3 else _kind(name, named, kind)))
            open_names[name] += 1
    if open_elements[-1][1] < 2:
        found.append((open_elements[-1][1], page[at:]))
    article, rest = (_plain(piece for kind, piece in found if kind == wanted) for wanted in (1, 0))
    if len(" ".join(article)) < TEASER * len(" ".join(rest)):
        return [], _plain(piece for _, piece in found)
    return article, rest


def _plain(pieces: Iterable[str | None]) -> list[str]:
    blocks = ("".join(block) for between, block in itertools.groupby(pieces, lambda piece: piece is None) if not between)
    return [text for block in blocks if (text := " ".join(html.unescape(block).split()))]


def _kind(name: str, named: str, outer: int) -> int:
    """Kind of an element by its tag and its class, id and role, inside one of kind ``outer``."""
    if name in CHROME and not (outer == 1 and name == "header") or OTHER_NAMES.search(named) and name != "body":
        return 3
    if name in ("article", "main"):
        return 1  # whatever the layout around it is called
    return 2 if outer == 2 or name != "body" and CHROME_NAMES.search(named) else outer


def extract_main_text(df: DataFrame, page: str = "html", url: str = "url", run: int = RUN) -> DataFrame:
    """Append the main text of every page as column ``text``, which is replaced if present.

    A page with an article gives the article, any other page its open text,
    both without what the runs of ``run`` words or more that the host's pages share
    show to be boilerplate; exact copies of a page don't count as differing. The parts
    of a very large host, which are dealt by hash, are each judged by their own
    pages. Without a usable url, all text stays. Null, empty and textless pages
    give an empty text. Rows with nulls elsewhere and repeated rows are kept as they are.
    """
    columns = [c for c in df.columns if c.lower() != "text"]
    host_name, stream_name, page_name, kept_name = (unused_name(df, f"made_{n}") for n in ("host", "stream", "page", "kept"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*columns).schema)

    def differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies of a page that a task meets again are left out
        for batch in batches:
            rows = []
            for host, value in zip(batch.column("host").to_pylist(), batch.column("page").to_pylist(), strict=True):
                text, in_article = _main_blocks(value)
                if host and text and (key := (host, _stream(text, in_article))) not in seen:
                    seen.add(key)
                    rows.append((*key, text, in_article))
            yield pa.RecordBatch.from_pylist([dict(zip(streams_schema.names, row, strict=True)) for row in rows], streams_schema)

    streams_schema = pa.schema([("host", pa.string()), ("stream", pa.int64()), ("blocks", pa.string()), ("in_article", pa.bool_())])
    pages = df.select(host_and_path(F.col(url))[0].alias("host"), F.col(page).alias("page"))
    size = F.avg(F.length("page")) * F.approx_count_distinct("page")
    large = pages.groupBy("host").agg(F.ceil(size / PART_CHARS).alias("parts")).where("parts > 1")  # few, as each has so much text
    streams = pages.mapInArrow(differing, "host string, stream long, blocks string, in_article boolean").join(F.broadcast(large), "host", "left")
    part = F.pmod("stream", F.coalesce("parts", F.lit(1))).alias("part")

    def without_boilerplate(table: pa.Table) -> pa.Table:
        _, first = np.unique(table["stream"].to_numpy(), return_index=True)
        table = table.take(first)
        texts = table["blocks"].to_pylist()
        words = [word_hashes(text.encode()) for text in texts]
        having = pages_having(words, run)
        ends, changed = np.cumsum([len(w) for w in words]), []
        for row, (text, in_article, end, own) in enumerate(zip(texts, table["in_article"].to_pylist(), ends, words, strict=True)):
            least = max(ARTICLE_PAGES, ARTICLE_SHARE * len(texts)) if in_article else max(2, SHARE * len(texts))
            starts = np.flatnonzero(having[end - len(own) : end] >= least)
            if len(starts):
                changed.append((row, _without_runs(text, starts, run, in_article)))
        rows = pa.array([row for row, _ in changed], pa.int64())
        return pa.table({"host": table["host"].take(rows), "stream": table["stream"].take(rows), "kept": pa.array([kept for _, kept in changed], pa.string())})

    changed = streams.select("host", part, "stream", "blocks", "in_article").groupBy("host", "part").applyInArrow(without_boilerplate, "host string, stream long, kept string")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_main_blocks(value) for value in batch.column(page_name).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), batch.column(host_name), pa.array([_stream(*f) for f in found], pa.int64()),
                 pa.array([text.replace("\n", " ") for text, _ in found], pa.string())],
                [*columns, host_name, stream_name, "text"])

    made = df.select(*columns, host_and_path(F.col(url))[0].alias(host_name), F.col(page).alias(page_name))
    made = made.mapInArrow(texts, f"{fields}, `{host_name}` string, `{stream_name}` long, text string")
    changed = stored(changed, "page-texts").select(F.col("host").alias(host_name), F.col("stream").alias(stream_name), F.col("kept").alias(kept_name))
    return made.join(changed, [host_name, stream_name], "left").select(*columns, F.coalesce(kept_name, "text").alias("text"))


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a token stream, in the order of their tokens.

    Suffixes sorted by their first tokens are sorted by twice as many through
    the places of their second halves, until no two are equal.
    """
    rank, length = np.unique(tokens, return_inverse=True)[1], 1
    while True:
        follows = np.zeros(len(rank), np.int64)
        follows[:-length] = rank[length:] + 1
        key = rank * (len(rank) + 1) + follows
        order = np.argsort(key)
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new
        length *= 2
        if new[-1] == len(rank) - 1 or length >= len(rank):
            return order


def pages_having(pages: list[np.ndarray], run: int) -> np.ndarray:
    """For every word of the pages, in their order, how many pages have the ``run`` words from there on; 0 at a page's end."""
    lengths = np.array([len(p) for p in pages])
    _, words = np.unique(np.concatenate(pages), return_inverse=True)
    # A token of its own ends every page, so that no two suffixes agree beyond it.
    stream = np.insert(words + len(pages), np.cumsum(lengths), np.arange(len(pages)))
    owner = np.repeat(np.arange(len(pages)), lengths + 1)
    order = suffix_array(stream)
    alike = np.ones(len(order) - 1, bool)  # whether neighbours have a beginning of ``run`` tokens in common
    padded = np.concatenate([stream, np.full(run, -1)])
    for i in range(run):
        alike &= padded[order[1:] + i] == padded[order[:-1] + i]
    group = np.concatenate([[0], np.cumsum(~alike)])
    held = np.sort(group * len(pages) + owner[order])
    held = held[np.diff(held, prepend=-1) != 0] // len(pages)
    having = np.empty(len(order), np.int64)
    having[order] = np.bincount(held)[group]
    ends = np.cumsum(lengths + 1)[owner]
    having[np.arange(len(order)) + run >= ends] = 0
    return having[stream >= len(pages)]


def _without_runs(text: str, starts: np.ndarray, run: int, in_article: bool) -> str:
    """The words of a text's blocks that no run of ``run`` words from one of the places covers.

    An article keeps blocks that are covered in part, and all of them if it is a copy.
    """
    blocks = [block.split(" ") for block in text.split("\n")]
    gone = np.zeros(sum(map(len, blocks)), bool)
    for start in starts:
        gone[start : start + run] = True
    if in_article:
        lengths = [len(block) for block in blocks]
        whole = np.logical_and.reduceat(gone, np.cumsum([0, *lengths[:-1]]))
        gone = np.repeat(whole & (gone.mean() <= COPIED), lengths)
    return " ".join(word for word, out in zip(itertools.chain.from_iterable(blocks), gone, strict=True) if not out)


def _main_blocks(page: str | None) -> tuple[str, bool]:
    """Blocks of a page's article, or else of its open text, on a line each, and whether it is an article."""
    article, rest = page_blocks(page)
    return "\n".join(article or rest), bool(article)


def _stream(text: str, in_article: bool) -> int:
    """Identifies the text of a page."""
    return xxh3_64_intdigest(text.encode(), seed=in_article) - (1 << 63)
