"""Written and mined URL rules. All URLs are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from voltlake.llm import url_rules
from voltlake.llm.url_rules import ALLOW, BLOCK, WRITTEN_RULES, judge, mine

PAGES = "page_id long, url string, host string, verdict string"


def judged(spark, urls: list, mined=None) -> list[tuple]:
    pages = spark.createDataFrame([(i, u, "x", "x") for i, u in enumerate(urls)], PAGES)
    return [tuple(r)[1:] for r in judge(pages, WRITTEN_RULES, mined or {}).orderBy("page_id").collect()]


def test_the_longest_written_rule_wins(spark):
    assert judged(spark, [
        "http://WWW.Example.ORG/es/1?a#b", "http://example.org/en/12", "http://example.org/en/2", "http://myexample.org/es/1",
        "http://a.com/fr/1", "http://a.com/de/", "http://a.com/DE/", "http://org?x/", "//a.org/", None, "", "a://b://c.org/",
        "x\ny://é.org/é/#://z.com/de/",
    ]) == [
        ("www.example.org", "/es/1", "example.org/es/", BLOCK), ("example.org", "/en/12", "example.org/en/1", BLOCK),
        ("example.org", "/en/2", "org/", ALLOW), ("myexample.org", "/es/1", "org/", ALLOW),
        ("a.com", "/fr/1", "com/fr/", ALLOW), ("a.com", "/de/", "com/de/", BLOCK), ("a.com", "/DE/", None, ALLOW),
        ("org", "", None, ALLOW), ("", "", None, ALLOW), ("", "", None, ALLOW), ("", "", None, ALLOW),
        ("b:", "//c.org/", None, ALLOW), ("é.org", "/é/", "org/", ALLOW),
    ]


def labelled(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "url string, blocked boolean")


def test_combinations_typical_of_blocked_urls_are_found(spark):
    rows = [(f"http://{h}.net/{p}/{i}", (h, p) == ("win", "play")) for i in range(40) for h in ("win", "news") for p in ("play", "read")]
    rules = mine(labelled(spark, rows + [(None, True), ("http://x.net/", None)]))
    assert rules == {("host:win", "play"): 1.0}
    urls = ["http://win.net/play/999", "http://win.net/read/1", "https://play.net/win", "http://a.win.org.net/x?y=play", None]
    assert [r[3] for r in judged(spark, urls, rules)] == [BLOCK, ALLOW, ALLOW, BLOCK, ALLOW]


def test_patterns_equal_those_counted_by_hand(spark):
    words = ["ads", "blog", "shop", "win"]
    rows = [(f"http://h.net/{'/'.join(w for b, w in enumerate(words) if n >> b & 1)}/{i}", n & 9 == 9) for n in range(16) for i in range(12)]
    rules = mine(labelled(spark, rows))
    assert rules == {("ads", "win"): 1.0}


def test_no_labels_no_patterns(spark):
    assert mine(labelled(spark, [])) == {}
    assert mine(labelled(spark, [("http://a.net/", False)] * 30)) == {}


def test_one_url_with_very_many_tokens(spark):
    long = "http://a.net/" + "/".join(f"t{i}" for i in range(50_000))
    rows = [(f"http://b.net/bad/{i}", True) for i in range(30)] + [(f"http://b.net/good/{i}", False) for i in range(30)]
    rules = mine(labelled(spark, rows + [(long, True)]))
    assert ("bad",) in rules and url_rules.MIN_CONFIDENCE <= min(rules.values())
    assert spark.createDataFrame([(long,)], "url string").select(
        url_rules.fits_a_pattern(F.col("url"), rules)
    ).first()[0] is False
