"""Allow and block rules for pages, passed on to their aliases.

A rule such as ``example.com/en/`` fits the urls of its host and all subdomains
whose path starts with the rule's; of several that fit, the longest decides
(for rules of one length the one with the longer host, then an allowing one).

A blocked page often has other addresses that no rule names: urls that redirect
to it, or pages that call it their canonical form.  Redirects and canonical links
are edges between urls; each connected component is one page with its aliases.
A url without a rule of its own is allowed if any alias is explicitly allowed,
else blocked if any alias is blocked, else allowed.  A rule that fits a url
itself always stands.  As aliases count urls that differ only in scheme,
fragment or the case of the host, and urls that only links mention.

Everything is SQL expressions and joins.  Rules are looked up by equality, for each
ending of a host and each beginning of a path as long as some rule's, so lists of many
million rules work, too.  Components come from repeated star steps over the
edges, stored after each round; a url that a third of the web links to is a
large key of a join, which adaptive execution splits.

Null urls and those without ``://`` have an empty host and path, fit no rule and
have no aliases.  Null pages have no links.  Every input row gives one output row.
In relative links, ``..`` isn't resolved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grouplend.llm.storage import run_folder, stored

ALLOW, BLOCK = "allow", "block"
RULES = [(ALLOW, "com/"), (BLOCK, "example.com/en/"), (ALLOW, "www.example.com/en/"), (BLOCK, "net/es/"), (BLOCK, "net/fr/")]
_MOST_HOST = 1 << 20  # characters; the lengths of a rule and its host share one number, by which the best rule is found
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """What makes two urls the same: host, path and query; null without a host."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(F.lit("//"), host_of(url), path_of(url), query))


def linked_urls(url: Column, html: Column) -> Column:
    """Targets of a page's canonical links and refresh redirects, as absolute urls."""
    value = lambda tag, name: F.regexp_extract(tag, rf"""(?i)\b{name}\s*=\s*["']?([^"'\s>]*)""", 1)
    body = F.regexp_replace(html, "(?s)<!--.*?-->", "")
    tags = F.when(html.rlike("(?i)canonical|refresh"), F.regexp_extract_all(body, F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0)))
    target = lambda tag: F.when(tag.rlike(r"""(?i)^<link\b.*\brel\s*=\s*["']?[^"'>]*\bcanonical\b"""), value(tag, "href")).when(
        tag.rlike(r"""(?i)^<meta\b.*\bhttp-equiv\s*=\s*["']?refresh\b"""), value(tag, "url"))
    site, page = F.concat(F.lit("http://"), host_of(url)), F.concat(F.lit("http://"), host_of(url), path_of(url))

    def absolute(link: Column) -> Column:
        return (F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
                .when((link == "") | link.startswith("#") | link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
                .when(link.startswith("//"), F.concat(F.lit("http:"), link))
                .when(link.startswith("/"), F.concat(site, link))
                .when(link.startswith("?"), F.concat(page, link))
                .otherwise(F.concat(F.regexp_replace(page, "(?<=[^/]/)[^/]*$", ""), link)))

    links = F.transform(tags, lambda tag: absolute(F.replace(target(tag), F.lit("&amp;"), F.lit("&"))))
    return F.filter(F.coalesce(links, F.array().cast("array<string>")), lambda x: x.isNotNull())


def with_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (distinct rows with host and path) with the ``rule`` that decides and its ``decision``, null where none fits.

    ``rules`` has the columns decision and rule.
    """
    host = F.translate(F.substring_index("rule", "/", 1), _UPPER, _LOWER)
    sizes = F.length("rule") * F.lit(_MOST_HOST).cast("long") + F.length(host)
    known = rules.filter(host != "").select(
        host.alias("_end"), F.substring("rule", F.length(host) + 1, F.length("rule")).alias("_begin"),
        (sizes * 2 + (F.col("decision") == ALLOW).cast("int")).alias("_best"))
    known = known.groupBy("_end", "_begin").agg(F.max("_best").alias("_best"))
    labels, lengths = known.agg(F.max(F.size(F.split("_end", r"\."))), F.collect_set(F.length("_begin"))).first()

    ends = F.expr(f"array_distinct(transform(sequence(1, {labels or 1}), k -> substring_index(host, '.', -k)))")
    begins = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    tried = urls.withColumn("_end", F.explode(ends)).withColumn("_n", F.explode_outer(begins))
    tried = tried.withColumn("_begin", F.col("path").substr(F.lit(1), F.col("_n"))).drop("_n")
    best = tried.join(known, ["_end", "_begin"], "left").groupBy(*urls.columns).agg(F.max("_best").alias("_best"))
    host_size = (F.shiftright("_best", 1) % _MOST_HOST).cast("int")
    path_size = F.expr(f"_best div {2 * _MOST_HOST}").cast("int") - host_size
    return best.select(*urls.columns, F.concat(F.right("host", host_size), F.col("path").substr(F.lit(1), path_size)).alias("rule"),
                       F.when(F.col("_best") % 2 == 1, ALLOW).when(F.col("_best").isNotNull(), BLOCK).alias("decision"))


def components(edges: DataFrame, folder: str) -> DataFrame:
    """node and the smallest node that it reaches, ``root``, for the nodes a and b of all edges but roots themselves.

    Two steps alternate until nothing changes: larger neighbours of a node move to its smallest
    neighbour, then smaller ones do.  What is left is one star for each component.
    """
    same = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before, number = stored(same.distinct(), f"{folder}/edges"), None, 0
    while (now := edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()) != before:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("root"))
        moved = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        moved = stored(moved, f"{folder}/larger-{number}")
        smallest = moved.groupBy("a").agg(F.min("b").alias("root"))
        others = moved.join(smallest, "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stored(others.union(smallest).distinct(), f"{folder}/smaller-{number}")
        before, number = now, number + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def blocked_aliases(links: DataFrame, rules: DataFrame, folder: str) -> DataFrame:
    """``address`` of every url in ``links`` (source and target addresses) that its aliases block."""
    both = links.select("source").union(links.select("target")).distinct()
    nodes = stored(both.select(F.monotonically_increasing_id().alias("node"), F.col("source").alias("address")), f"{folder}/nodes")
    number = lambda end: nodes.select(F.col("node").alias(end[0]), F.col("address").alias(end[1]))
    edges = links.join(number(("a", "source")), "source").join(number(("b", "target")), "target").select("a", "b")
    roots = components(edges, folder)
    judged = with_rules(nodes.withColumn("host", host_of(F.concat(F.lit(":"), "address"))).withColumn(
        "path", path_of(F.concat(F.lit(":"), "address"))), rules)
    judged = stored(judged.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), f"{folder}/judged")
    blocked = judged.filter("decision is not null").groupBy("root").agg(F.max(F.col("decision") == ALLOW).alias("allowed")).filter("not allowed")
    return judged.join(blocked, "root", "left_semi").select("address")


def judge_pages(pages: DataFrame, rules: DataFrame, folder: str, redirects: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``pages`` has page_id, url and html; ``redirects`` (source and target urls) adds redirects that a crawler saw.
    """
    rows = stored(pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url",
                               linked_urls(F.col("url"), F.col("html")).alias("links")), f"{folder}/pages")
    links = rows.select(F.col("url").alias("source"), F.explode("links").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    links = links.select(_address(F.col("source")).alias("source"), _address(F.col("target")).alias("target"))
    links = stored(links.filter("source <> target").distinct(), f"{folder}/links")

    urls = rows.select("row", "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), _address(F.col("url")).alias("own"))
    judged = with_rules(urls, rules)
    # Only urls without a rule look for aliases; the others get keys of their own, so that they don't meet in one task.
    judged = judged.withColumn("address", F.coalesce(F.when(F.col("rule").isNull(), F.col("own")), F.col("row").cast("string")))
    blocked = blocked_aliases(links, rules, folder).withColumn("inherited", F.lit(BLOCK))
    return judged.join(blocked, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decision", "inherited", F.lit(ALLOW)).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every page by the rules in ``RULES``."""
    rules = spark.createDataFrame(RULES, "decision string, rule string")
    return judge_pages(spark.read.parquet(f"{source_dir}/pages.parquet"), rules, run_folder(spark, "urls"))
