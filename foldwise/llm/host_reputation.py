"""Filter pages by host rules and by the record of their hosts.

The record is the share of bad pages.  Few pages say little, so each estimate is drawn
towards that of the level above: a host towards its registered domain, this towards its
public suffix, and this towards all pages.  The beta prior of a level gets its weight
from how much the units of that level differ.  A host is blocked when even the lower
end of its posterior is too high.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.line_runs import lower_ascii
from foldwise.session import Scratch

#: Path rules: hosts with their subdomains, and how a path begins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp", "com.br", "com.cn", "com.mx", "com.tr", "co.in", "co.kr", "co.za"]
LEVELS = ["host", "domain", "suffix"]
MAX_BAD_SHARE = 0.5
DEVIATIONS = 2.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL, both empty where there is no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return lower_ascii(host), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a parent domain whose path begins the URL's path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def with_levels(table: DataFrame) -> DataFrame:
    """Add the registered domain and the public suffix of ``host``."""
    labels = F.split("host", r"\.")
    last = F.array_join(F.slice(labels, -2, 2), ".")
    n = F.when(F.size(labels) < 2, 1).when(last.isin(TWO_LABEL_SUFFIXES), 2).otherwise(1)

    def last_labels(k: Column) -> Column:
        k = F.least(k, F.size(labels))
        return F.array_join(F.slice(labels, -k, k), ".")

    return table.withColumns({"suffix": last_labels(n), "domain": last_labels(n + 1)})


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """The posterior share of bad pages per host, from ``outcomes`` (host, bad).

    Returns host, n, n_bad, expected and lower, its expected value less
    ``DEVIATIONS`` standard deviations.  Rows with a null in either column don't
    count; no outcomes give no hosts.
    """
    counts = outcomes.dropna(subset=["host", "bad"]).groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("int")).alias("n_bad"))
    # Written once, as every level reads the counts again.
    counts = Scratch(outcomes.sparkSession, "host-reputation").table(with_levels(counts), keep=True)
    total = counts.agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")).first()
    counts = counts.withColumn("expected", F.lit((total.n_bad + 1) / (total.n + 2) if total.n else 0.5))
    for k in reversed(range(len(LEVELS))):
        above = F.first("expected").alias("above")
        units = counts.groupBy(*LEVELS[k:]).agg(F.sum("n").alias("pages"), F.sum("n_bad").alias("bad"), above)
        chance = F.col("above") * (1 - F.col("above"))
        apart = F.col("pages") * (F.col("bad") / F.col("pages") - F.col("above")) ** 2
        seen = units.agg(F.sum("pages").alias("n"), F.count("*").alias("units"), F.sum(apart).alias("squares"), F.avg(chance).alias("chance")).first()
        weight = prior_weight(seen.n or 0, seen.units, seen.squares or 0.0, seen.chance or 0.25)
        size = F.col("pages") + weight
        units = units.select(*LEVELS[k:], ((F.col("bad") + weight * F.col("above")) / size).alias("expected"), size.alias("size"))
        counts = counts.select(*LEVELS, "n", "n_bad").join(units, LEVELS[k:])
    spread = F.sqrt(F.col("expected") * (1 - F.col("expected")) / (F.col("size") + 1))
    return counts.select("host", "n", "n_bad", "expected", (F.col("expected") - DEVIATIONS * spread).alias("lower"))


def prior_weight(n: int, units: int, squares: float, chance: float) -> float:
    """How many pages the level above counts for, from 1 to 1000.

    This is the moment estimate for a beta-binomial: ``squares`` is how far
    ``units`` with ``n`` pages are from the level above, and ``chance`` the
    variance of one page.  Units that differ no more than by chance get the most.
    """
    beyond = squares - units * chance
    if n <= units or beyond <= 0:
        return 1000.0
    return min(1000.0, max(1.0, chance * (n - units) / beyond - 1))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Judge each page (host, html) by its own text: bad if it is nearly empty or full of symbols."""
    text = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    n_words = F.size(F.split(F.trim(text), r"\s+"))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return pages.select("host", ((n_words < 50) | (symbols > 0.1 * n_words)).alias("bad"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to ``pages`` (page_id, url).

    A fitting rule decides; ``rules`` is a short list that becomes part of the
    query.  Other pages are blocked if their host's share of bad pages is surely
    over ``MAX_BAD_SHARE``.  Hosts without outcomes, and pages without a host, are
    allowed.  Repeated rows stay.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = host_reputation(outcomes).filter((F.col("lower") > MAX_BAD_SHARE) & (F.col("host") != "")).select("host", F.lit("block").alias("by_record"))
    by_rule = reduce(lambda found, rule: found.when(F.col("rule") == rule, F.lit(rules[rule])), rules, F.when(F.lit(False), F.lit("")))
    return judged.join(blocked, "host", "left").select("page_id", "host", "path", "rule", F.coalesce(by_rule, "by_record", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the rules and by its host's record."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return filter_urls(pages, page_outcomes(pages.select(url_parts(F.col("url"))[0].alias("host"), "html")))
