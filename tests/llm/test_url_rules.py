"""URL verdicts by curated and mined rules; all hosts are invented."""

import random
import re
from itertools import combinations

from tillcast.llm.url_rules import CURATED, judge_urls, mine_rules

URLS = [
    None, "", "no address", "http://WWW.Example.COM/en/1", "http://example.com/en/1?x=://",
    "https://a.example.com/en/", "https://badexample.com/en/", "http://com", "http://x.com?/en/",
    "http://a.net/es/1#t", "http://net/fr/", "http://a.net/fr", "x://y.org/en/\nz", "://É.COM/",
]


def expected(url):
    match = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [rule for rule in CURATED
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)]
    best = max(fits, key=lambda rule: len(rule.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_curated_rules(spark):
    rows = list(enumerate(URLS + URLS[:5]))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = {row.page_id: row for row in judge_urls(pages).collect()}
    assert len(found) == len(rows)
    for page_id, url in rows:
        host, path, rule, verdict = expected(url)
        row = found[page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert verdict is None or row.verdict == verdict
    assert judge_urls(pages.limit(0)).count() == 0
    assert {row.verdict for row in judge_urls(pages.limit(2)).collect()} == {"allow"}


def test_mined_rules_catch_what_looks_blocked(spark):
    urls = [f"http://s{i % 40}.net/fr/{i}" for i in range(300)]
    urls += [f"http://s{i % 40}.net/de/{i}" for i in range(300)]
    urls += ["http://s1.net/fr", "http://s2.org/fr/1", "http://s3.net/de/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {row.page_id: row for row in judge_urls(pages).collect()}
    assert (found[600].rule, found[600].verdict) == (None, "block")
    assert "folder:fr" in found[600].mined
    assert found[602].verdict == "allow" and found[400].verdict == "allow"


def test_longer_rules_need_more_confidence(spark):
    rows = [(["folder:a", "b"], "block")] * 9 + [(["folder:a"], "allow"), (["c"], None), (["b"], None)]
    rules = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.1, 0.8)
    assert {tuple(row.tokens): round(row.confidence, 2) for row in rules.collect()} == {
        ("folder:a",): 0.9, ("b", "folder:a"): 1.0}


def test_rules_equal_those_of_all_combinations(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        folder, top = rng.choice("abcd"), rng.choice("xyz")
        tokens = [f"folder:{folder}", f"top:{top}", f"depth:{rng.randint(1, 2)}"][rng.random() < 0.1:]
        blocked = (folder == "a") or (folder == "b" and top == "x") or rng.random() < 0.1
        rows.append((tokens, rng.choice([None, "block" if blocked else "allow"])))
    known = [(set(tokens), verdict) for tokens, verdict in rows if verdict]
    every = {part for tokens, _ in known for n in (1, 2, 3) for part in combinations(sorted(tokens), n)}
    confident = {}
    for part in every:
        verdicts = [verdict for tokens, verdict in known if tokens.issuperset(part)]
        blocks = verdicts.count("block")
        if (blocks >= 0.02 * len(known) and blocks >= 0.8 * len(verdicts)
                and any(token.startswith("folder:") for token in part)):
            confident[part] = blocks / len(verdicts)
    expected = {part: value for part, value in confident.items() if not any(
        set(other) < set(part) and known_value >= value for other, known_value in confident.items())}
    rules = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.02, 0.8)
    found = {tuple(row.tokens): row.confidence for row in rules.collect()}
    assert found.keys() == expected.keys() and len(found) > 1
    assert all(abs(found[part] - expected[part]) < 1e-9 for part in found)
