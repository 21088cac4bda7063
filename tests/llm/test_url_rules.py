from __future__ import annotations

import re

from orderlens.llm import jobs, url_rules
from tests.conftest import data_dir

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def expected(page_id, url: str | None, rules=RULES) -> tuple:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if c.isascii() else c for c in found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return page_id, host, path, best[3], best[2]


def test_sample_pages(spark):
    for name in ("odd", "sf0.01"):
        rows = spark.read.parquet(f"{data_dir(name)}/pages.parquet").select("page_id", "url").collect()
        assert sorted(map(tuple, jobs.url_verdicts(spark, data_dir(name)).collect()), key=str) == sorted((expected(*r) for r in rows), key=str)


def test_nested_hosts_and_odd_urls(spark):
    rules = [("b.c", "/", "block"), ("a.b.c", "/x", "allow"), ("c", "", "allow"), ("d", "/", "block")]
    hosts = ["c", "b.c", "a.b.c", "z.a.b.c", "ab.c", "b.cc", "b-c", "xb.c", "B.C", "d", "e.d", "d.e", "", ".c", "c.", "ü.c", "b!.c"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x", "/x/y?q#f", "/?u=http://d/", "#a/b")]
    urls += [None, "", "no scheme", "://b.c/", "http://http://d/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, key string").repartition(7)
    table = spark.createDataFrame([*rules, (None, "/", "block"), ("c", None, "block")], "host string, path string, verdict string")
    got = url_rules.judged_urls(pages, table)
    assert sorted(map(tuple, got.collect()), key=str) == sorted((expected(i, u, rules) for i, u in enumerate(urls)), key=str)
    assert url_rules.judged_urls(pages.limit(0), table).collect() == []
    assert {r.verdict for r in url_rules.judged_urls(pages, table.limit(0), "block").collect()} == {"block"}
