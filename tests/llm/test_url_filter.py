import random
import re

import pyarrow as pa

from thermolake.llm.url_filter import SITE_RULES, GlobAutomaton, judged_urls


def test_automaton_agrees_with_regular_expressions():
    rng = random.Random(9)
    make = lambda letters, most: "".join(rng.choice(letters) for _ in range(rng.randrange(most)))
    for _ in range(40):
        globs = [make("ab*", 9) for _ in range(12)] + ["*" + "ab" * 40 + "*", "", "*"]
        texts = [make("ab", 14) for _ in range(30)] + ["", None, "b" + "ab" * 45]
        found = GlobAutomaton(globs).matches(pa.array(texts, pa.string()))
        for text, row in zip(texts, found):
            want = [re.fullmatch(re.escape(glob).replace(r"\*", ".*"), text or "") is not None for glob in globs]
            assert row.tolist() == want, (text, globs)


def test_longest_rule_wins(spark):
    cases = {
        "https://shop.example.com/fr/1?x=/en/": ("shop.example.com", "/fr/1", "com/", "allow"),
        "https://Example.COM/en/1#top": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.www.example.com/en/x": ("a.www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://evil.org/x.example.com/en/": ("evil.org", "/x.example.com/en/", None, "allow"),
        "http://example.com?q": ("example.com", "", None, "allow"),
        "http://site.net/es/": ("site.net", "/es/", "net/es/", "block"),
        "http://casino-win.org/a": ("casino-win.org", "/a", None, "block"),
        "no scheme.com/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
        "http://a.org/" + "z" * 5000: ("a.org", "/" + "z" * 5000, None, "allow"),
    }
    rows = [(k, url) for k, url in enumerate(cases)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS canonical")
    found = judged_urls(pages, SITE_RULES).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row)[1:] == list(cases.values())[row.page_id]
    assert judged_urls(pages.limit(0)).count() == 0
