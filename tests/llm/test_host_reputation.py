import re

from pyspark.sql import functions as F

from foldwise.llm.host_reputation import RULES, filter_urls, host_reputation, page_verdicts, prior_weight, with_levels


def parts(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


def rule(host, path):
    fits = [r for r in RULES if (host == r.partition("/")[0] or host.endswith("." + r.partition("/")[0])) and path.startswith("/" + r.partition("/")[2])]
    return max(fits, key=len, default=None)


def test_urls_and_rules(spark):
    urls = ["http://A.Example.NET/en/1?x#y", "x://example.net/EN/", "http://net/", "http://net", "h://notexample.com/de/", "h://example.com/de/a://b", "example.com/de/", None, "", "://", "a\n://W.org/fr/\n?", "h://É.org?/fr/", "h://x.org/fr"]
    rows = [(i, url) for i, url in enumerate(urls)] + [(0, urls[0]), (None, urls[1])]
    none = spark.createDataFrame([], "host string, bad boolean")
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "1 as host"), none).collect()
    want = [(page, *parts(url), rule(*parts(url)), RULES.get(rule(*parts(url)), "allow")) for page, url in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_few_pages_lean_on_their_domain(spark):
    rows = [("a.bad.com", i % 10 > 0) for i in range(60)] + [("b.bad.com", i % 10 > 0) for i in range(60)] + [("new.bad.com", True)]
    rows += [(f"{h}.good{k}.com", i % 20 == 0) for k in range(6) for h in "ab" for i in range(40)] + [("new.good1.com", True), (None, True), ("x.com", None)]
    record = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert "x.com" not in record and len(record) == 16
    assert record["a.bad.com"].lower > 0.5 and record["new.bad.com"].expected > 0.6
    assert record["new.good1.com"].expected < 0.5 and record["a.good1.com"].lower < 0.1


def test_levels(spark):
    df = spark.createDataFrame([("a.b.co.uk",), ("x.com",), ("com",), ("",), ("w.x.com",)], "host string")
    assert {r.host: (r.domain, r.suffix) for r in with_levels(df).collect()} == {"a.b.co.uk": ("b.co.uk", "co.uk"), "x.com": ("x.com", "com"), "com": ("com", "com"), "": ("", ""), "w.x.com": ("x.com", "com")}


def test_prior_weight():
    assert prior_weight(1000, 10, 0.0, 0.2) == 1000 and prior_weight(1000, 10, 200.0, 0.2) == 1


def test_whole_pages(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/pages.parquet").collect()
    got = page_verdicts(spark, data_dir)
    want = sorted((r.page_id, *parts(r.url), str(rule(*parts(r.url)))) for r in rows)
    assert sorted((r.page_id, r.host, r.path, str(r.rule)) for r in got.collect()) == want
    assert got.filter(F.col("rule").isNotNull() & (F.col("verdict") != F.when(F.col("rule").isin("net/", "example.com/de/"), "block").otherwise("allow"))).count() == 0
