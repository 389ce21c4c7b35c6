"""Rules for URLs, and templates learnt where no rule fits. All addresses are made up for the test."""

from pyspark.sql import functions as F

from roundtrip.llm.url_filter import Rule, judge_urls

RULES = [Rule("net/", True), Rule("example.net/en/", False), Rule("example.com/de/", True), Rule("org/fr/", False)]


def test_longest_rule_of_the_host_wins(spark):
    urls = {
        "https://a.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", False),
        "http://example.net/EN/1#top": ("example.net", "/EN/1", "net/", True),
        "https://net/": ("net", "/", "net/", True),
        "https://planet/": ("planet", "/", None, False),
        "https://a.net": ("a.net", "", None, False),
        "https://a.net?x://b.org/fr/": ("a.net", "", None, False),
        "https://b.example.com/de/2/": ("b.example.com", "/de/2/", "example.com/de/", True),
        "https://x.org/fr/3\n": ("x.org", "/fr/3\n", "org/fr/", False),
        "x.org/fr/3": ("", "", None, False),
        None: ("", "", None, False),
    }
    pages = spark.createDataFrame([(i, url, 1) for i, url in enumerate(urls)], "page_id long, url string, host int")
    got = judge_urls(pages, RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in got] == list(urls.values())
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert judge_urls(pages.union(pages), RULES).count() == 2 * len(urls)


def labelled(spark, rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, bad boolean")


def test_pages_are_judged_by_their_template(spark):
    rows = [(f"http://shop.test/spam/{i}", True if i < 9 else None) for i in range(12)]
    rows += [(f"http://shop.test/news/{i}", False if i < 9 else None) for i in range(12)]
    rows += [(f"http://shop.test/rare/{i}", True if i < 2 else None) for i in range(4)]
    rows += [(f"http://other.test/spam/{i}", None) for i in range(3)]
    # Names that vary become a wildcard.
    rows += [(f"http://shop.test/user/name-{'x' * i}z/ads", True if i % 2 else None) for i in range(80)]
    got = judge_urls(labelled(spark, rows), [], label_col="bad", max_branches=20)
    blocked = got.groupBy("host", "template").agg(F.max("blocked").alias("b"), F.min("blocked").alias("all"))
    assert {tuple(r) for r in blocked.collect()} == {
        ("shop.test", "/spam/#", True, True), ("shop.test", "/news/#", False, False),
        ("shop.test", "/rare/#", True, True), ("other.test", "/spam/#", False, False),
        ("shop.test", "/user/*/ads", True, True)}


def test_few_labels_decide_only_with_similar_branches(spark):
    few = [(f"http://a.test/one/{i}", True if i < 2 else None) for i in range(4)]
    alone = judge_urls(labelled(spark, few), [], label_col="bad")
    assert alone.where("blocked").count() == 0
    more = few + [(f"http://a.test/two/{i}", True) for i in range(9)] + [(f"http://a.test/good/{i}", False) for i in range(9)]
    merged = judge_urls(labelled(spark, more), [], label_col="bad")
    assert {r.template for r in merged.where("blocked").collect()} == {"/one/#", "/two/#"}
