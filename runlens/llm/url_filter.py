"""URL filters: domain and path rules whose decisions reach a page's redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.components import connected_components
from runlens.session import materialize
from runlens.sources.tables import read_table

# (host, start of the path, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that only tell where a visitor came from.
TRACKING = "utm_[a-z]+|ref|gclid|fbclid"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def usual_address(url: Column) -> Column:
    """The address that the usual redirects lead to, without scheme.

    They drop ``www.`` and ``m.``, fragments, tracking parameters and a slash at the end.
    """
    query = F.regexp_extract(F.regexp_replace(url, "#.*", ""), r"(?s)\?(.*)$", 1)
    rest = F.filter(F.split(query, "&"), lambda p: ~p.rlike(f"^({TRACKING})(=|$)") & (p != ""))
    return F.concat(F.regexp_replace(url_host(url), r"^(www|m)\.", ""), F.regexp_replace(url_path(url), "/$", ""),
                    F.when(F.size(rest) > 0, F.concat(F.lit("?"), F.array_join(rest, "&"))).otherwise(""))


def linked_address(url: Column, html: Column) -> Column:
    """Where the page's canonical link or its refresh redirect leads, as an absolute URL, else NULL."""
    tag = F.regexp_extract(html, r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    moved = F.regexp_extract(html, r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    link = F.coalesce(F.nullif(F.regexp_extract(tag, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1), F.lit("")),
                      F.nullif(F.regexp_extract(moved, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1), F.lit("")))
    scheme = F.regexp_extract(url, r"(?s)^(.*?)://", 1)
    return (F.when(link.rlike("^[a-zA-Z][a-zA-Z0-9+.-]*://"), link)
            .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
            .when(link.startswith("/"), F.concat(scheme, F.lit("://"), url_host(url), link))
            .when(link.isNotNull(), F.concat(scheme, F.lit("://"), url_host(url), F.regexp_replace(url_path(url), "[^/]*$", ""), link)))


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add rule and verdict of the longest rule that fits each url; both are NULL where none does.

    ``rules`` has rule_host, rule_path and verdict. A rule fits its host and every subdomain when
    the path starts with the rule's, so each url is joined on the ends of its host name.
    """
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.concat("rule_host", "rule_path")
    best = (addresses.select("url", "path", F.explode(ends).alias("rule_host")).join(rules, "rule_host")
            .filter(F.col("path").startswith(F.col("rule_path")))
            .groupBy("url").agg(F.max(F.struct(F.length(rule), rule.alias("rule"), F.col("verdict").alias("verdict"))).alias("best")))
    return addresses.join(best, "url", "left").select(addresses["*"], "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Give every page its host, path, longest fitting rule and verdict.

    Pages that no rule fits follow their aliases: all addresses connected by canonical links,
    refresh redirects and the usual redirects. One allowed alias allows them, else one blocked
    alias blocks them, else they are allowed.

    A NULL url, or one without ``://``, has an empty host and path and is allowed. Pages with the
    same url share one verdict; page_id may repeat or be NULL.
    """
    spark = pages.sparkSession
    url = F.coalesce("url", F.lit(""))
    links = materialize(pages.select(url.alias("url"), linked_address(url, F.coalesce("html", F.lit(""))).alias("target")).distinct(),
                        spark, "url_filter", "links")
    addresses = links.select("url").union(links.select("target").filter("target IS NOT NULL")).distinct()
    addresses = addresses.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = materialize(match_rules(addresses, rules), spark, "url_filter", "judged")
    ends = (judged.filter("host <> ''").select(F.col("url").alias("a"), usual_address(F.col("url")).alias("b"))
            .union(links.filter("target IS NOT NULL")))
    alias = connected_components(ends, "url_filter").withColumnRenamed("vertex", "url")
    known = judged.join(alias, "url").groupBy("component").agg(
        F.max(F.col("verdict") == "allow").alias("allowed"), F.max(F.col("verdict") == "block").alias("blocked"))
    followed = F.when(F.col("allowed"), "allow").when(F.col("blocked"), "block").otherwise("allow")
    verdicts = (judged.join(alias, "url", "left").join(known, "component", "left")
                .select(F.col("url").alias("_url"), "host", "path", "rule", F.coalesce("verdict", followed).alias("verdict"),
                        F.col("component").alias("alias_of")))
    return pages.select("page_id", url.alias("_url")).join(verdicts, "_url").drop("_url")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    rules = spark.createDataFrame(list(RULES), "rule_host string, rule_path string, verdict string")
    return judge_pages(read_table(spark, root, "pages"), rules)
