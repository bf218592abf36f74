"""Quality rules and URL rules against plain Python."""

import random
import re

import pytest

from corpus_rows import DOCUMENTS, ODD_TEXTS, document_rows, lower, sentence, words
from gigledger.llm import quality_rules, url_rules

RULES = [("com", "/", "allow"), ("shop.test", "/en/", "block"), ("www.shop.test", "/en/", "allow"), ("net", "/es/", "block"),
         ("net", "/es/ok/", "allow"), ("a.b.c.test", "/x/y/z/", "block"), (None, "/", "block"), ("tie.test", "/", "block"), ("tie.test", "/", "allow")]


def brute_verdict(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


def test_urls_get_the_longest_fitting_rule(spark):
    rng = random.Random(2)
    hosts = ["com", "X.COM", "xcom", "shop.test", "www.shop.test", "a.www.Shop.test", "net", "b.net", "z.a.b.c.test", "tie.test", "", "com:80", ".com", "com."]
    paths = ["", "/", "/en", "/en/", "/en/a?b=/es/", "/es/ok/1", "/es/okay", "/x/y/z/", "/x/y/z#/q", "?/en/", "//", "/EN/"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "shop.test/en/", "a://b.net/es/://com/", "\n://net/es/\nx", "x" * 100_000, "h://net/es/" + "a/" * 20_000]
    pages = spark.createDataFrame([(k, u, "mine") for k, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == brute_verdict(r.url), r.url[:80]


def test_urls_without_rules_or_rows_and_bad_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.test/x")], "page_id long, url string")
    rules = spark.createDataFrame([("a.test", "/x", "block")], "host string, path string, verdict string")
    assert [(r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules.limit(0)).collect()] == [(None, "allow")]
    assert url_rules.judge_urls(pages.limit(0), rules.withColumn("path", rules.path.substr(1, 1))).count() == 0
    with pytest.raises(Exception, match="must start and end"):
        url_rules.judge_urls(pages, rules).collect()


def brute_counts(text):
    w = words(text)
    windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
    counts = {x: windows.count(x) for x in set(windows)} if len(windows) < 3000 else {x: 2 for x in windows}
    repeated = {k + j for k, x in enumerate(windows) if counts[x] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def test_counts_of_quality_rules(spark):
    rng = random.Random(3)
    texts = ["\n".join(rng.choice(["", sentence(rng, rng.randrange(30)), "same line again", "a #1 & b|c <d>"]) for _ in range(12)) for _ in range(40)]
    texts += [*ODD_TEXTS, "a b a b a b c", "a a a", "𝒳y z\n𝒳y z\n𝒳y z "]
    got = quality_rules.apply_rules(spark.createDataFrame(document_rows(texts), DOCUMENTS)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute_counts(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_texts_unlike_their_language_are_rejected(spark):
    rng = random.Random(4)
    usual = [sentence(rng, 80).capitalize() + ". the of and" for _ in range(40)]
    noise = " ".join(f"{rng.randrange(10**9)}$%#|" for _ in range(80))
    rows = document_rows([*usual, noise], lang="en") + [(99, usual[0], None, None, None), (100, noise, None, None, None)]
    got = {r.doc_id: r.kept for r in quality_rules.apply_rules(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert got == {**{k: True for k in range(40)}, 40: False, 99: True, 100: False}
    assert quality_rules.apply_rules(spark.createDataFrame([], DOCUMENTS)).count() == 0
