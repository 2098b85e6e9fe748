"""Verdicts on web addresses.  All addresses are made up for the tests."""

import pytest

from webtrail.llm.url_filter import fitted_weights, judge_urls


@pytest.fixture(scope="module")
def weights(spark):
    return fitted_weights(spark)


def judged(spark, urls, weights, **settings):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' as host", "1 as match", "'y' as verdict")
    return [tuple(row)[1:5] for row in judge_urls(pages, weights, **settings).orderBy("page_id").collect()]


def test_hosts_paths_and_rules(spark, weights):
    urls = {
        "https://Sub.EXAMPLE.net/en/Page?q=/de/": ("sub.example.net", "/en/Page", "example.net/en/", "allow"),
        "http://example.net/de/1#top": ("example.net", "/de/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"),
        "https://example.org/fr/?a": ("example.org", "/fr/", "org/fr/", "allow"),
        "https://example.org/FR/": ("example.org", "/FR/", None, "allow"),
        "https://orchestra.example.net": ("orchestra.example.net", "", None, "allow"),
        "https://ÉCOLE.example.org?u=http://b.net/": ("École.example.org", "", None, "allow"),
        "a://b://c/d": ("b:", "//c/d", None, "allow"),
        "line\nbreak://school.example.com/\npath": ("school.example.com", "/\npath", None, "allow"),
        "www.example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judged(spark, list(urls), weights) == list(urls.values())


def test_unseen_addresses_are_told_apart(spark, weights):
    bad = ["https://www.grand-casino.example.com/en/77", "http://spam-farm.example.com/de/12", "https://m.cheap-viagra.example.org/fr/9", "http://blog.xxx-videos.example.com/es/404", "http://www.pills-online.example.org/de/810", "https://m.instant-loans.example.com/en/5"]
    good = ["https://www.village-school.example.com/en/77", "http://river-museum.example.com/de/12", "https://m.orchestra.example.org/fr/9", "http://blog.carpentry.example.com/es/404", "http://www.city-library.example.org/de/810", "https://m.national-park.example.com/en/5"]
    verdicts = [verdict for *_, verdict in judged(spark, bad + good, weights, rules=())]
    right = sum(map(str.__eq__, verdicts, ["block"] * len(bad) + ["allow"] * len(good)))
    assert right >= 11 and "block" not in verdicts[len(bad) :]


def test_odd_tables(spark, weights):
    assert judged(spark, [], weights) == []
    long = "https://example.com/" + "a/" * 50_000
    assert [host for host, *_ in judged(spark, [long, long], weights)] == ["example.com"] * 2
    plan = judge_urls(spark.createDataFrame([], "page_id long, url string"), weights)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
