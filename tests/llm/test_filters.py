"""Secrets against plain regular expressions, URL rules and model, benchmark leaks."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tests.llm.texts import by_id, table, word_pool
from tillroll.llm import url_filter
from tillroll.llm.benchmark_leaks import Item, Matcher, common_in_order, find_leaks
from tillroll.llm.secret_scan import BASE_RULES, Scanner, scan_secrets
from tillroll.llm.url_filter import judge_urls


def test_secrets_equal_plain_regular_expressions(spark):
    rng = random.Random(6)
    # Made-up pieces of credentials; none of them is real.
    parts = ["password", "Api_Key", "token", "=", ": ", '"', "'", " ", "AKIA", "ABCDEF123456", "é",
             "0a1b2c3d4e5f", "deadbeef", "/+x", "secret", "\n", "passwd:=", "apikey='", "Z" * 20]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300)]
    expected = {}
    for k, text in enumerate(texts):
        spans = sorted((m.start(), n, m.end()) for n, r in enumerate(BASE_RULES)
                       for m in re.finditer(r.pattern, text) if len(m[r.group]) >= r.least)
        said = ",".join(f"{BASE_RULES[n].kind}:{a}:{b}" for a, n, b in spans)
        expected[k] = (*(sum(n == i for _, n, _ in spans) for i in range(3)),
                       hashlib.sha256(said.encode()).hexdigest())
    assert sum(map(sum, (e[:3] for e in expected.values()))) > 200
    assert by_id(scan_secrets(table(spark, texts)), "n_assign", "n_access", "n_hex",
                 "base_sha256") == expected


def test_url_rules_and_model(spark):
    urls = {"https://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
            "https://WWW.Example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
            "http://x.net/es/a?b#c": ("x.net", "/es/a", "net/es/", "block"),
            "no address": ("", "", None, "allow"),
            "https://casino-bonus.example.org/slots": ("casino-bonus.example.org", "/slots", None, "block"),
            "https://library.example.org/novels/3": ("library.example.org", "/novels/3", None, "allow")}
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(rows).collect()}
    assert found == dict(enumerate(urls.values()))


def test_common_subsequence():
    assert common_in_order(list("abcbdab"), list("bdcaba")) == 4
    assert common_in_order([], list("a")) == common_in_order(list("a"), []) == 0


def test_leaks_exact_reworded_and_clean(spark):
    rng = random.Random(7)
    pool, other = word_pool(7, "abcdefgh", 400), word_pool(8, "mnopqrst", 400)
    items = [" ".join(rng.choices(pool, k=rng.randint(15, 60))) + ". "
             + " ".join(rng.choices(pool, k=3)) + "." for _ in range(40)]
    texts, expected = [], set()
    for i, item in enumerate(items):
        around = [" ".join(rng.choices(rng.choice([pool, other]), k=rng.randint(0, 200)))
                  for _ in range(2)]
        said = item.upper().split()
        if i % 2:  # every seventh word is another one, but for the answer
            said[:-3] = [rng.choice(other) if k % 7 == 3 else w for k, w in enumerate(said[:-3])]
        expected.add((len(texts), i))
        texts += [f"{around[0]} {' '.join(said)} {around[1]}", " ".join(rng.choices(pool, k=300))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(table(spark, texts), benchmark).collect()}
    assert found == expected


def test_short_items_have_to_be_found_exactly(spark):
    items = [(1, "Paris is big"), (2, "one two three four five six seven eight"), (3, "..."), (4, "five")]
    texts = ["I know: PARIS, is big.", "paris is very big", "two three four five six seven eight", "one two", ""]
    for chosen in (items, items[:1]):
        found = find_leaks(table(spark, texts), spark.createDataFrame(chosen, "item_id int, text string"))
        assert {(r.doc_id, r.item_id) for r in found.collect()} == (
            {(0, 1), (2, 2), (2, 4)} if len(chosen) > 1 else {(0, 1)})


def test_many_items_take_little_memory():
    rng = random.Random(9)
    pool = [b"w%d" % k for k in range(60_000)]
    items = [Item(k, rng.choices(pool, k=60), []) for k in range(2_000)]
    vocabulary = {w: k for k, w in enumerate(sorted({w for i in items for w in i.words}))}
    tracemalloc.start()
    weight, basis = np.ones(len(vocabulary) + 1), np.random.default_rng(1).normal(size=(len(vocabulary), 64))
    matcher = Matcher(items, [], vocabulary, weight, basis)
    text = b" ".join(items[7].words).decode()
    assert 7 in {item_id for item_id, _, _ in matcher.leaks(text)}
    assert tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()


def test_long_runs_take_little_memory():
    scanner = Scanner(BASE_RULES)
    text = "0a1b" * 250_000
    tracemalloc.start()
    assert scanner.spans(text) == [(0, 2, len(text))]
    assert tracemalloc.get_traced_memory()[1] < 30e6
    tracemalloc.stop()


def test_url_model_on_sites_it_has_not_seen(spark):
    """Every fifth labelled address is left out in turn; no two share a site."""
    labelled = [(u, True) for u in url_filter.WANTED_URLS] + [(u, False) for u in url_filter.UNWANTED_URLS]
    random.Random(3).shuffle(labelled)
    right = {True: [], False: []}
    for fold in range(5):
        known = [x for k, x in enumerate(labelled) if k % 5 != fold]
        model = url_filter.train_model(spark, *([u for u, wanted in known if wanted == side] for side in (True, False)))
        url = F.col("url")
        rows = spark.createDataFrame(labelled[fold::5], "url string, wanted boolean").withColumn(
            "grams", url_filter.grams(url_filter.host_of(url), url_filter.path_of(url)))
        for r in model.transform(rows).select("wanted", "prediction").collect():
            right[r.wanted].append(r.wanted == (r.prediction == 0))
    shares = {side: np.mean(found) for side, found in right.items()}
    assert shares[True] >= 0.9 and shares[False] >= 0.7, shares
