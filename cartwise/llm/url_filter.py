"""Block or allow pages by URL rules, also where a page is reached under another name."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1))


def host(url: Column) -> Column:
    """Host of a URL, ASCII letters in lower case; empty without ``://``."""
    found = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """What a server is asked for: the URL without its fragment, its host in lower case."""
    scheme = F.lower(F.regexp_extract(url, r"(?s)^.*?://", 0))
    asked = F.regexp_extract(_after_scheme(url), r"(?s)^[^/?#]*([^#]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.concat(scheme, host(url), asked)).otherwise(F.substring_index(url, "#", 1))


def without_dots(url: Column) -> Column:
    """A URL whose path has its ``.`` and ``..`` steps carried out."""
    root, way, rest = (F.regexp_extract(url, r"(?s)^([^:/?#]+://[^/?#]*)([^?#]*)(.*)$", k) for k in (1, 2, 3))
    steps = F.split(way, "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    walk = lambda done, x: F.when(x == "..", up(done)).when(x == ".", done).otherwise(F.concat(done, F.array(x)))
    done = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array(F.lit("")), walk)
    folder = F.when(way.rlike(r"/\.\.?$"), "/").otherwise("")
    return F.when(way.rlike(r"/\.\.?(/|$)"), F.concat(root, F.array_join(done, "/"), folder, rest)).otherwise(url)


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs of URLs of one page: its own and that of its canonical link or redirect."""
    tag = lambda pattern: F.regexp_extract("html", pattern, 0)
    canonical = tag(r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>")
    refresh = tag(r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>")
    links = pages.select("url", F.array(canonical, refresh).alias("tags")).where("tags[0] != '' or tags[1] != ''")
    links = links.select("url", F.explode("tags").alias("tag"))
    to = F.regexp_extract("tag", r"(?i)(?:\bhref\s*=\s*|\burl\s*=\s*)[\"']?([^\"'>\s]+)", 1)
    links = links.select("url", F.replace(to, F.lit("&amp;"), F.lit("&")).alias("to")).where("to != ''")
    scheme = F.regexp_extract("url", r"^[^:/?#]+:", 0)
    root = F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*", 0)
    folder = F.regexp_extract("url", r"^([^:/?#]+://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    full = (
        F.when(F.col("to").contains("://"), F.col("to"))
        .when(F.col("to").startswith("//"), F.concat(scheme, "to"))
        .when(F.col("to").startswith("/"), F.concat(root, "to"))
        .otherwise(F.concat(folder, "to"))
    )
    return links.select(address(F.col("url")).alias("a"), address(without_dots(full)).alias("b"))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each of the distinct URLs, as columns url, rule and verdict.

    ``rules`` has rule, a host followed by the start of a path, and verdict. A
    rule fits its host and all subdomains.
    """
    rules = rules.select(
        "rule", "verdict", F.substring_index("rule", "/", 1).alias("suffix"), F.regexp_extract("rule", "/.*", 0).alias("start")
    )
    places = urls.select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    names = F.split("host", r"\.")
    suffixes = F.transform(names, lambda _, i: F.array_join(F.slice(names, i + 1, F.size(names)), "."))
    by_host = places.select("host").distinct().select("host", F.explode(suffixes).alias("suffix")).join(rules, "suffix")
    fits = places.join(by_host, "host").where(F.col("path").startswith(F.col("start")))
    best = fits.groupBy("url").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
    return best.select("url", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict on every page, from its own rule or from those of its other names.

    ``pages`` needs page_id, url and html; other columns are ignored. Returns
    page_id, host, path, rule, verdict (block or allow) and aliased, true where
    only another name of the page is blocked.

    URLs joined by redirects and canonical links, over any number of steps, are
    one page. If a rule blocks one of them, all are blocked, except those that
    a rule of their own allows. A page without any rule is allowed. A NULL url,
    or one without ``://``, has an empty host and path and fits no rule. NULL
    html has no links. Repeated rows are judged alike; an empty table gives an
    empty result.
    """
    links = alias_links(pages)
    parts = connected_components(links)
    own = pages.select("page_id", "url", address(F.col("url")).alias("address"))
    urls = own.select(F.col("address").alias("url")).union(parts.select("node")).where("url is not null").distinct()
    fitting = matching_rules(urls, rules).withColumnRenamed("url", "address")
    blocked = parts.join(fitting.where("verdict = 'block'"), parts.node == F.col("address")).select("component").distinct()
    aliases = parts.join(blocked, "component").select(F.col("node").alias("address"), F.lit(True).alias("alias_blocked"))
    rule_or_alias = F.coalesce("verdict", F.when(F.col("alias_blocked"), "block").otherwise("allow"))
    return (
        own.join(fitting, "address", "left")
        .join(aliases, "address", "left")
        .select(
            "page_id",
            host(F.col("url")).alias("host"),
            path(F.col("url")).alias("path"),
            "rule",
            rule_or_alias.alias("verdict"),
            (F.col("verdict").isNull() & F.coalesce("alias_blocked", F.lit(False))).alias("aliased"),
        )
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every crawled page under the standing rules."""
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judge_pages(spark.read.parquet(f"{base_dir}/pages.parquet"), rules)
