import re

from feedlines.llm.queries import URL_RULES, filter_urls
from feedlines.llm.url_filter import judge_urls
from tests.conftest import data_dir

URLS = [None, "", "no address", "http://", "HTTP://A.EXAMPLE.net/en/x?y=/z", "http://example.net/EN/",
        "https://notexample.com/de/", "https://example.com/de/#x", "https://example.com/de", "x://net",
        "x://net/", "a://b://example.com/de/", "http://É.org/fr/1", "http://sub.a.org/fr/", "http://org/fr/\n",
        "http://" + "a." * 50_000 + "example.com/de/", "http://example.com./de/", "http://.net/"]


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in URL_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_every_address_gets_the_longest_rule(spark):
    rows = [(i, u, "extra") for i, u in enumerate(URLS * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    rules = spark.createDataFrame(URL_RULES + [(None, "/", "block")], "host string, path string, verdict string")
    got = {r[0]: tuple(r[1:]) for r in judge_urls(pages, rules).collect()}
    assert got == {i: expected(u) for i, u, _ in rows}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_stored_pages(spark):
    urls = dict(map(tuple, spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet").select("page_id", "url").collect()))
    got = filter_urls(spark, data_dir("sf0.01")).collect()
    assert len(got) == len(urls)
    assert all(tuple(r[1:]) == expected(urls[r.page_id]) for r in got)
