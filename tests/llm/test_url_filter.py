"""URL verdicts against a plain Python reading of the rules."""

from urllib.parse import quote

from pyspark.sql import functions as F

from canvass.llm.url_filter import RULES, judge_urls


def judge(url, listed):
    url = url or ""
    rest = url.split("://", 1)[1] if "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    verdict = best[2] if best else ("block" if listed(host) else "allow")
    return host, path, best and best[0] + best[1], verdict


def test_equals_plain_rules(spark):
    odd = [None, "", "no scheme", "http://", "x://Org/", "https://EXAMPLE.org/es/1?a://b", "a://b.example.org/en/12#x",
           "a://notexample.org/en/1", "http://org", "http://a.com?/fr/", "http://a.com#/fr/", "http://h://x/y"]
    urls = odd + [f"https://h{k}.example.net/{quote(str(k))}" for k in range(4000)] + ["https://h3.example.net/"] * 50
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = judge_urls(pages, F.col("host").rlike("^h[0-9]*3[.]"))
    want = [(k, *judge(u, lambda h: h.startswith("h") and h.split(".")[0].endswith("3") and h[1:2].isdigit()))
            for k, u in enumerate(urls)]
    assert sorted(map(tuple, got.collect())) == want


def test_nothing_listed_and_empty_table(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(none, F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge_urls(one, F.lit(None).cast("boolean")).collect()[0]["verdict"] == "allow"
