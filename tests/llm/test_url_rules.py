import re

from phiscope.llm.url_rules import PATTERN_RULES, SITE_RULES, judge

URLS = ["https://example.com/en/1", "http://WWW.Example.com/en/?q=/x", "https://a.b.example.com/fr/2#top", "https://example.com",
        "https://shop.net/es/", "http://net/fr/a", "http://notnet/fr/a", "ftp://x.org/login", "http://x.org/loginx", "no address",
        "http://x.org/print/1", "https://x.org/a.zip?b", "", None, "://", "http://x.org/calendar/2020/1", "http://ÄB.com/É",
        "http://example.com:80/en/", "http://x.org/a?b=http://example.com/en/", "http://myexample.com/en/"]
SITES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in SITES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    blocked = any(re.search(r.pattern, host + path) for r in PATTERN_RULES)
    return host, path, None, "block" if blocked else "allow"


def test_verdicts_match_running_every_rule(spark):
    pages = spark.createDataFrame([(u,) for u in URLS * 2], "url string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge(pages, SITE_RULES + PATTERN_RULES).collect()}
    assert found == {u: expected(u) for u in URLS}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([("http://a.b/c",)], "url string")
    assert judge(pages, [], default="block").first().verdict == "block"
    assert judge(pages.limit(0), SITE_RULES).count() == 0
