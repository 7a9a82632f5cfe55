"""Quality rules for texts, kept as a ledger of failure bits.

Every rule is evaluated once per text. The ledger stores the measurements and
one integer whose bits say which rules the text fails. Policies are versioned
masks over those bits, so a policy can be changed or compared with others, and
a rule's own effect can be counted, without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.words import unused_name

SPACE = r"\x20\x09-\x0D"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A named test that a text fails when ``fails``, given its measurements, is true."""

    name: str
    fails: Callable[[Column], Column]


#: The order fixes each rule's bit. Add new rules at the end, so that stored ledgers stay readable.
RULES = (
    Rule("few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 10 * m["n_dup_lines"] > 4 * m["n_lines"]),
    Rule("capital_letters", lambda m: 10 * m["n_capitals"] > 4 * m["word_chars"]),
    Rule("repeated_neighbours", lambda m: 10 * m["n_stutters"] > 2 * m["n_words"]),
    Rule("odd_word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])),
)

#: Rules that each version of the policy enforces.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(rule.name for rule in RULES),
}


def mask(policy: str) -> int:
    """The failure bits that a policy looks at."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule.name in POLICIES[policy])


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it any number of times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of WINDOW words found twice or more in the text."""
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW + 1)
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        # Sorted by hash, equal windows are neighbours; their places, sorted again, each add the words not yet counted.
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        equal = lambda s, i, j: F.coalesce(F.get(s, i)["h"] == F.get(s, j)["h"], F.lit(False))
        places = _bound(placed, lambda s: F.transform(F.filter(s, lambda w, i: equal(s, i, i - 1) | equal(s, i, i + 1)), lambda w: w["i"]))
        return _bound(F.sort_array(places), lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(WINDOW), at - F.coalesce(F.get(p, i - 1), F.lit(-WINDOW)))), F.lit(0), lambda a, b: a + b))

    repeats = _bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, repeats).otherwise(0)


def measurements(text: Column) -> Column:
    """Counts over a whole text, as one struct; a null text counts as empty.

    n_words; word_chars (characters in words); n_symbols; n_lines (lines with a
    word); n_dup_lines (those equal to an earlier one); n_repeat_words (words in
    8-word runs found twice or more); n_capitals; n_stutters (words equal to the
    word before).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda word: word != "")
    stutters = lambda w: F.size(F.filter(w, lambda word, i: (i > 0) & (word == F.get(w, i - 1))))
    long = lambda column, name: column.cast("long").alias(name)
    counts = lambda w: F.struct(long(F.size(w), "n_words"), long(_repeated_words(w), "n_repeat_words"), long(stutters(w), "n_stutters"))
    by_line = lambda n: F.struct(long(F.size(n), "n_lines"), long(F.size(n) - F.size(F.array_distinct(n)), "n_dup_lines"))
    shorter = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    return F.struct(
        _bound(words, counts).alias("words"), _bound(lines, by_line).alias("lines"),
        long(F.length(F.translate(text, SPACE_CHARS, "")), "word_chars"),
        long(F.length(text) - F.length(F.translate(text, SYMBOLS, "")), "n_symbols"),
        long(shorter(r"\p{Lu}"), "n_capitals"))


def ledger(df: DataFrame, text: str = "text", name: str = "ledger") -> DataFrame:
    """Append a struct with all measurements and ``failures``, the bits of the rules that the text fails.

    Works row by row on whole texts, so no row moves and no key can be hot. A
    null or empty text has zero counts and fails ``few_words``.
    """
    raw = measurements(F.col(text))
    out = df.withColumn(name, raw)
    m = F.col(name)
    flat = {**{k: m["words"][k] for k in ("n_words", "n_repeat_words", "n_stutters")}, **{k: m["lines"][k] for k in ("n_lines", "n_dup_lines")}, **{k: m[k] for k in ("word_chars", "n_symbols", "n_capitals")}}
    out = out.withColumn(name, F.struct(*(column.alias(key) for key, column in flat.items())))
    bits = sum((F.when(rule.fails(m), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES)), F.lit(0))
    return out.withColumn(name, m.withField("failures", bits))


def passes(failures: Column, policy: str = "v1") -> Column:
    """Whether a text with these failure bits is kept under a policy."""
    return failures.bitwiseAND(F.lit(mask(policy))) == 0


def without_rejected(df: DataFrame, text: str = "text", policy: str = "v1") -> DataFrame:
    """Only the rows whose text a policy keeps, with unchanged columns."""
    name = unused_name(df, "ledger")
    return ledger(df, text, name).where(passes(F.col(name)["failures"], policy)).drop(name)


def ablations(ledgers: DataFrame, policy: str = "v1", name: str = "ledger") -> DataFrame:
    """For every rule of a policy: texts that fail it, and texts that only this rule rejects.

    Rows are first counted by their bits, so at most 2^rules rows are compared.
    """
    patterns = ledgers.groupBy(F.col(name)["failures"].bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << bit).alias("bit")) for bit, rule in enumerate(RULES) if rule.name in POLICIES[policy])))
    each = patterns.select("bits", "count", rules.alias("r"))
    hit = each["bits"].bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this_rule"))
