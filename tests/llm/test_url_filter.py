"""URL rules and the listed-URL filter against plain Python."""

from tally.llm.url_filter import RULES, url_verdicts

URLS = [
    "http://Example.com/en/1", "https://www.example.com/en/1?x=1", "http://a.www.example.com/en/", "http://x.net/es/5#top",
    "http://x.net/de/5", "http://x.net/de/5.html?utm_source=a", "https://www.X.net/de/5/", "http://notexample.com/en/1",
    "http://example.com", "http://com/", "no scheme/en/", "", None, "http://?q", "https://y.org/a?u=http://x.net/es/", "http://x.net/de/6",
    "http://y.org/p?b=2&a=1&utm_x=3", "http://x.net:80/es/", "http://x.net/es", "\nhttp://x.net/fr/\n1",
]
LISTED = ["http://x.net/de/5", "http://y.org/p?a=1&b=2", None, "no host", "http://x.net/de/5"]


def by_hand(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best and best[2]


def test_rules_and_list(spark):
    pages = spark.createDataFrame([(i, u, "h", "c") for i, u in enumerate(URLS)], "page_id bigint, url string, host string, canonical string")
    listed = spark.createDataFrame([(u, 1) for u in LISTED], "url string, block int")
    got = {r.page_id: r for r in url_verdicts(pages, listed).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = by_hand(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == (verdict or ("block" if i in (4, 5, 6, 16) else "allow")), url


def test_false_hits_of_the_filter_are_removed(spark, monkeypatch):
    monkeypatch.setattr("tally.llm.url_filter.BLOCKS", 1)  # every bit is soon set, so every page is a possible hit
    pages = spark.range(3000).selectExpr("id page_id", "concat('http://h.org/', id) url")
    listed = pages.where("page_id % 3 = 0").select("url")
    got = url_verdicts(pages, listed).collect()
    assert len(got) == 3000 and all((r.verdict == "block") == (r.page_id % 3 == 0) for r in got)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://h.org/")], "page_id bigint, url string")
    assert url_verdicts(pages, pages.select("url").limit(0)).first().verdict == "allow"
    assert url_verdicts(pages.limit(0), pages).count() == 0
