"""Operators that judge or measure one text at a time."""

import itertools
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.llm import language_model, main_text, quality_rules, toxicity, url_rules
from tests.llm.tables import ODD_TEXTS, documents, text, words


def measured(value: str) -> tuple:
    """The quality measurements, worked out plainly."""
    w = re.findall(r"[^ \t-\r]+", value)
    windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered |= set(range(i, i + 8))
    lines = [line for line in value.split("\n") if re.search(r"[^ \t-\r]", line)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", value)), len(lines) - len(set(lines)), len(covered)


def test_quality_ledger_equals_plain_counts(spark):
    line = text(12, 3)
    texts = [*ODD_TEXTS, text(200, 4), f"{line}\n{line}\n{text(9, 5)}\n{line}", "a " * 40, "#1 <b> | x & y", " ".join(words(30, 6) + words(10, 6))]
    rows = quality_rules.ledger(documents(spark, list(enumerate(texts)))).collect()
    for row in rows:
        m = row["ledger"]
        assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"]) == measured(row["text"] or "")
    kept = quality_rules.without_rejected(documents(spark, [(1, text(200, 4), 5), (2, None, 5), (3, "a " * 40, 5)], "doc_id long, text string, ledger int"))
    assert [(r["doc_id"], r["ledger"]) for r in kept.collect()] == [(1, 5)]


def test_ablations_count_what_only_one_rule_rejects(spark):
    rows = documents(spark, [(1, "few words"), (2, text(50, 1)), (3, "A B C"), (4, None)])
    found = {r["rule"]: (r["fails"], r["only_this_rule"]) for r in quality_rules.ablations(quality_rules.ledger(rows)).collect()}
    assert found["few_words"][0] == 3 and found["capital_letters"] == (1, 0) and set(found) == set(quality_rules.POLICIES["v1"])


def test_toxic_words_are_learned_and_located(spark):
    # Made-up insults: "blarg" stands alone, "snorp" takes endings.
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        own = words(60, i)
        if toxic:
            own[7], own[30] = "Blarg!", f"snorp{own[0]}"
        rows.append((i, " ".join(own)))
        labels.append((i, int(toxic)))
    model = toxicity.learn_toxicity(documents(spark, rows), documents(spark, [*labels, (None, 1), (5000, None)], "doc_id long, toxic int"))
    new = documents(spark, [(1, "ab cd blarg, ef"), (2, text(500, 999)), (3, None), (4, ""), (5, "xx snorpzz")])
    found = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(new, model).collect()}
    assert found[1]["score"] > 0.5 and found[5]["score"] > 0.5 and max(found[i]["score"] for i in (2, 3, 4)) < 0.3
    assert [(s["start"], s["stop"]) for s in found[1]["spans"]] == [(6, 12)]
    assert sorted(r["doc_id"] for r in toxicity.without_toxic(new, model).collect()) == [2, 3, 4]
    unlabelled = toxicity.learn_toxicity(documents(spark, rows), documents(spark, [], "doc_id long, toxic int"))
    assert unlabelled.score("blarg")[0] == 0.0


def test_language_model_counts_and_prefers_known_order(spark):
    body = " ".join(words(20, 1) * 5)
    rows = [(1, body), (2, body.upper()), (3, None), (4, text(30, 50)), (5, " ".join(reversed(body.split()))), (None, body)]
    scored = language_model.score_texts(documents(spark, rows), F.col("doc_id") < 4, block_documents=2).collect()
    found = {r["doc_id"]: r for r in scored}
    assert len(scored) == 6 and {r["train_tokens"] for r in scored} == {203}
    assert (found[3]["n_tokens"], found[3]["n_known"]) == (1, 1) and found[4]["n_known"] == 1 and found[1]["n_known"] == 101
    counts, total = Counter([*body.split() * 2, *["\n"] * 3]), 203
    expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*body.split(), "\n"])
    assert abs(found[1]["base_score"] - expected) < 1e-6
    assert found[1]["score"] > found[5]["score"] and found[1]["score"] > found[1]["base_score"]


def test_main_text_drops_marked_parts_and_runs_of_the_host(spark):
    article = "<nav>Home</nav><article><h1>T &amp; x</h1><p><b>a\n b<br>c<script>var t='</p>'</script></article><footer>f</footer>"
    shared = "Sign up now for our very best weekly letters"
    plain = "<body><p>{}</p><p>" + shared + "</p><div class='comments'>no</div></body>"
    rows = [(1, "http://a.org/1", article, 9), (2, "http://b.org/1", plain.format("first here"), 9), (3, "http://b.org/2", plain.format("second there"), 9),
            (4, "http://c.org/2", plain.format("alone"), 9), (5, None, None, 9), (6, "x", "", None), (6, "x", "", None)]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string, made_host int")).collect()
    assert sorted((r["page_id"], r["text"], r["made_host"]) for r in out if r["page_id"] < 6) == [
        (1, "T & x a b c", 9), (2, "first here", 9), (3, "second there", 9), (4, f"alone {shared}", 9), (5, "", 9)]
    assert len(out) == 7


def test_main_text_keeps_prose_that_few_pages_of_a_host_share(spark):
    menu, quotes = text(12, 1), [text(10, 100 + i) for i in range(31)]
    prose = [f"{text(30, 200 + i)} {quotes[i]} {text(20, 300 + i)} {quotes[i + 1]}" for i in range(30)]
    rows = [(i, f"http://a.org/{i}", f"<p>{menu}</p><p>{p}</p>") for i, p in enumerate(prose)]
    rows += [(30 + i, url, f"<p>{p}</p>") for i, (url, p) in enumerate(zip((None, "no address"), prose, strict=False))]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in out} == dict(enumerate(prose + prose[:2]))


def test_runs_of_the_host_decide_inside_articles_too(spark):
    """Blocks that nearly all articles of a host have go; a heading that some have, quotes within a block and copies stay."""
    notice, heading, quote = text(12, 1), text(9, 2), text(10, 3)
    own = [[heading] * (i % 3 == 0) + [text(60, 100 + i), f"{text(30, 200 + i)} {quote}"] for i in range(30)]
    copy = [text(50, 4), text(50, 5)]
    copies = [[f"own{i}", *copy] for i in range(30)]
    page = lambda blocks: "<nav>menu</nav><article>" + "".join(f"<p>{b}</p>" for b in blocks) + "</article>"
    rows = [(i, f"http://a.org/{i}", page([*blocks, notice])) for i, blocks in enumerate(own)] + [(30 + i, f"http://b.org/{i}", page(b)) for i, b in enumerate(copies)]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in out} == {i: " ".join(blocks) for i, blocks in enumerate(own + copies)}


@pytest.mark.parametrize("run", [1, 3, 8])
def test_pages_having_a_run_equal_a_plain_count(run):
    deal = random.Random(run)
    for _ in range(50):
        pages = [[deal.randrange(3) for _ in range(deal.randrange(1, 30))] for _ in range(deal.randrange(1, 6))]
        runs = [[tuple(p[i : i + run]) if i + run <= len(p) else None for i in range(len(p))] for p in pages]
        having = Counter(itertools.chain.from_iterable(map(set, runs)))
        assert main_text.pages_having([np.array(p, np.uint64) for p in pages], run).tolist() == [having[r] if r else 0 for own in runs for r in own]


def test_class_names_never_remove_an_article():
    kept = ["<article class='post no-sidebar'>{}</article>", "<div class='content has-sidebar'><article>{}</article></div>", "<div id='header-layout'>menu<main>{}</main>menu</div>",
            "<article class=post><header>{}</header></article><aside>x</aside>", "<body class='search'><article>{}</article>"]
    assert [main_text.page_text(page.format("a b"))[0] for page in kept] == ["a b"] * len(kept)
    others = ["<div class='comments'><article>x</article></div>", "<article class='comment'>x</article>", "<nav><article>x</article></nav>", "<div class='main-sidebar'>x</div>"]
    assert [main_text.page_text(page) for page in others] == [("", "")] * len(others)
    body = text(60, 1)
    assert main_text.page_text(f"<div>{body}</div><article>read more</article><p>end</p>") == ("", f"{body} read more end")


@pytest.mark.parametrize("part", ["<a ", "</ ", "<! ", "<script ", "<a '", "<!-- ", "<div>", "<div></ul>", "</div>"])
def test_broken_pages_are_read_in_linear_time(part):
    start = time.process_time()
    main_text.page_text(part * (1_000_000 // len(part)))
    main_text.page_text("<div>" * 100_000 + "</ul>" * 100_000)
    assert time.process_time() - start < 5


def test_longest_site_rule_wins_and_words_match_whole(spark):
    rules = [url_rules.site_rule(*r) for r in (("net/", "block"), ("example.net/en/", "allow"), ("org/fr", "block"))] + list(url_rules.UNWANTED_HOSTS)
    urls = ["http://A.Example.NET/en/1?q=/x", "x://example.net/de", "http://notexample.net/en/", "http://b.net", "https://w.org/french", "https://w.org/Fr",
            "http://free-bets.example.com/", "http://alphabets.com/", "no address", None, "http://casino.example.com:80#t"]
    rows = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    found = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(rows, rules).orderBy("page_id").collect()]
    assert found == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"), ("notexample.net", "/en/", "net/", "block"),
        ("b.net", "", None, "allow"), ("w.org", "/french", "org/fr", "block"), ("w.org", "/Fr", None, "allow"), ("free-bets.example.com", "/", None, "block"),
        ("alphabets.com", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("casino.example.com:80", "", None, "block")]


def test_url_rules_equal_a_run_of_every_rule_on_every_address(spark):
    deal = random.Random(5)
    name = lambda: "".join(deal.choices("abX1", k=deal.randint(1, 3)))
    sites = {f"{name()}.{name()}/{deal.choice(['', name(), name() + '/', name() + '/' + name()])}" for _ in range(3000)} | {"a.com/Xen/"}
    rules = [url_rules.site_rule(site, deal.choice(["allow", "block"])) for site in sorted(sites)]
    urls = ["http://a.com/Xen/1", "http://a.com/xen/1", *(f"http://{name()}.{name()}.{name()}/{name()}/{name()}" for _ in range(400))]
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).orderBy("page_id").collect()
    expected = []
    for url in urls:
        host, _, path = url.removeprefix("http://").partition("/")
        fits = [r for r in rules for h, _, p in [r.name.partition("/")] if f".{host.lower()}".endswith(f".{h.lower()}") and path.startswith(p)]
        best = max(fits, key=lambda r: (len(r.name), r.name), default=None)
        expected.append((best.name, best.verdict) if best else (None, "allow"))
    assert [(r["rule"], r["verdict"]) for r in found] == expected
    assert expected[0][0] == "a.com/Xen/" and expected[1][0] is None and len({e[0] for e in expected}) > 50
