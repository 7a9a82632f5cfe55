"""Allow and block rules for web addresses.

Each pattern rule is filed under its rarest literal token, as counted over the
addresses at hand. The tokens of an address fetch the few rules filed under
them, and only those rules run their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = r"[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for addresses whose ``host/path`` text matches a regular expression.

    ``literals`` are lower-case tokens that every matching address contains
    whole. Of the rules that match, the one with the highest weight decides.
    """

    name: str | None
    pattern: str
    literals: tuple[str, ...]
    verdict: str
    weight: int = 0


def site_rule(site: str, verdict: str) -> UrlRule:
    """Rule for a ``host/path`` prefix: fits the host and its subdomains; longer rules win over shorter ones.

    Capital letters count in the path, not in the host.
    """
    host, _, path = site.partition("/")
    host = host.lower()
    # The last piece of a path may be the beginning of a longer word, so it isn't a whole token.
    whole = re.findall(TOKEN, host) + re.findall(TOKEN + r"(?=[^a-z0-9])", path.lower())
    return UrlRule(site, rf"(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(whole), verdict, len(site))


def word_rule(*words: str) -> UrlRule:
    """Unnamed rule that blocks hosts in which all the words stand between dots or hyphens, in this order."""
    return UrlRule(None, r"[^/]*?(?<![^.-])" + r"(?![^.-])[^/]*?(?<![^.-])".join(map(re.escape, words)) + r"(?![^./-])", words, "block", -1)


#: Host words of link farms, gambling, pill shops and trackers. They decide where no site rule fits.
UNWANTED_HOSTS = tuple(word_rule(*words) for words in (
    ("casino",), ("bets",), ("betting",), ("poker",), ("slots",), ("jackpot",), ("pills",), ("viagra",), ("cialis",),
    ("spam",), ("porn",), ("xxx",), ("adult", "video"), ("escort",), ("payday", "loan"), ("ads", "track"), ("adserver",),
    ("tracker",), ("click", "track"), ("free", "download"), ("warez",), ("torrent",), ("replica", "watches"),
))


def host_and_path(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(df: DataFrame, rules: Sequence[UrlRule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Append host, path, rule (name of the deciding rule, if any) and verdict to every row.

    Rules match against the text ``host`` + ``path``. Rows that no rule fits,
    null addresses included, get ``otherwise`` and a null rule. Columns of the
    same names are replaced.
    """
    host, path = host_and_path(F.col(url))
    parsed = df.withColumns({"host": host, "path": path})
    tokens = sorted({t for rule in rules for t in rule.literals})
    address = F.lower(F.concat("host", "path"))
    found = parsed.select(F.explode(F.array_distinct(F.regexp_extract_all(address, F.lit(f"({TOKEN})")))).alias("token")).where(F.col("token").isin(tokens))
    counts = {r["token"]: r["count"] for r in found.groupBy("token").count().collect()}  # no more rows than the rules have tokens
    index: dict[str | None, list] = defaultdict(list)
    for rule in rules:
        index[min(rule.literals, key=lambda t: (counts.get(t, 0), t), default=None)].append(rule)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filed = {token: [(r, re.compile(r.pattern)) for r in own] for token, own in index.items()}
        split = re.compile(TOKEN).findall
        for batch in batches:
            names, verdicts = [], []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True):
                text = host + path
                fetched = [pair for token in {None, *split(text.lower())} for pair in filed.get(token, ())]
                best = max((r for r, pattern in fetched if pattern.match(text)), key=lambda r: (r.weight, r.name or ""), default=None)
                names.append(best and best.name)
                verdicts.append(best.verdict if best else otherwise)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(verdicts, pa.string())], [*batch.schema.names, "rule", "verdict"])

    rest = parsed.drop("rule", "verdict")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(judge, f"{fields}, rule string, verdict string")
