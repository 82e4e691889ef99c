from stayflow.llm.url_filter import canonical_url, judge_urls

RULED = {
    "http://a.net/x": ("a.net", "/x", "net/", "block"),
    "https://WWW.Example.NET/en/1?q#f": ("www.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    "http://notnet/": ("notnet", "/", None, "allow"),
    "http://a.net": ("a.net", "", None, "allow"),
    "a.net/x": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
LISTED = ["http://shop.example.org/deal?b=2&a=1", "http://shop.example.org/deal?b=2&a=1", None]


def test_rules(spark):
    pages = spark.createDataFrame([(u, "x") for u in RULED], "url string, host string")
    listed = spark.createDataFrame([(u,) for u in LISTED], "url string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, listed).collect()} == RULED
    assert judge_urls(pages.limit(0), listed).count() == 0
    assert judge_urls(pages, listed.limit(0)).count() == len(RULED)


def test_list_holds_whatever_the_filter_lets_through(spark):
    listed = spark.range(0, 40_000, 2).selectExpr("concat('https://www.site.example.edu/p/', id, '/') as url")
    pages = spark.range(40_000).selectExpr("id", "concat('http://site.example.edu/p/', id, '?utm_source=x#y') as url")
    judged = judge_urls(pages.union(pages), listed)
    assert judged.count() == 80_000 and judged.where("(verdict = 'block') <> (id % 2 = 0)").count() == 0


def test_one_spelling_per_page(spark):
    urls = ["http://www.shop.example.org/deal/?a=1&ref=z&b=2", "https://Shop.example.org/deal?b=2&a=1#top", *LISTED]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r[0] for r in rows.select(canonical_url(rows.url)).collect()} == {"shop.example.org/deal?a=1&b=2", ""}
