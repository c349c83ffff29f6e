from __future__ import annotations

import re

from encore.llm import urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def by_hand(url: str | None) -> tuple[str, str, str | None]:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == (h := r.split("/", 1)[0]) or host.endswith("." + h)) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_listed_rules(spark, sf001):
    odd = [None, "", "no scheme", "http://", "http://NET/x", "http://a.net", "http://A.Example.NET/en/1?x#y", "x://example.com/de", "x://badexample.com/de/1",
           "http://É.net/?a://b", "a://b://c/d", "http://x.org/fr/#", "http://x.org\n/fr/"]
    table = spark.createDataFrame([(i, u, "old") for i, u in enumerate(odd)], "page_id long, url string, rule string")
    for pages in (table, spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url")):
        for r in urls.judge(pages, RULES).collect():
            assert (r.host, r.path, r.rule) == by_hand(r.url), r.url
            assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")
    assert urls.judge(table.limit(0), RULES).count() == 0


def test_mined_rules_judge_other_urls(spark):
    # Made-up addresses: folders named "pills" belong to blocked hosts nearly everywhere.
    rows = [f"http://h{i}.bad.example/pills/{i}" for i in range(40)] + [f"http://h{i}.good.example/news/{i}" for i in range(40)]
    rows += ["http://new.example/pills/1", "http://new.example/news/1"]
    pages = spark.createDataFrame([(u,) for u in rows], "url string")
    verdicts = {r.url: r.verdict for r in urls.judge(pages, {"bad.example/": "block"}).collect()}
    assert verdicts["http://new.example/pills/1"] == "block" and verdicts["http://new.example/news/1"] == "allow"
    assert all(verdicts[u] == "allow" for u in rows[40:80])
