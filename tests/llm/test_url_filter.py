"""Page verdicts against plain Python, on urls and pages made up for the test."""

import random
import re

from grouplend.llm import url_filter
from grouplend.llm.storage import run_folder

RULES = [*url_filter.RULES, ("block", "b.com/xyz"), ("allow", "a.b.com/x"), ("block", "twice.org/"), ("allow", "twice.org/"), ("block", "whole.org")]


def parts(url):
    if not url or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return "".join(c.lower() if c.isascii() else c for c in host), path


def deciding_rule(host, path):
    fits = []
    for decision, rule in RULES:
        own, slash, begin = rule.partition("/")
        if host and (host == own or host.endswith("." + own)) and path.startswith(slash + begin):
            fits.append((len(rule), len(own), decision == "allow", rule, decision))
    return max(fits)[3:] if fits else (None, None)


def address(url):
    host, path = parts(url)
    return host and host + path + re.match(r"[^?#]*(\?[^#]*)?", url).expand(r"\1")


def verdicts(pages, links):
    """By walking through the links from every page."""
    near = {}
    for a, b in links:
        a, b = address(a), address(b)
        if a and b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = []
    for page_id, url in pages:
        rule, verdict = deciding_rule(*parts(url))
        if verdict is None:
            seen, todo = set(), [address(url)]
            while todo:
                if (a := todo.pop()) not in seen:
                    seen.add(a)
                    todo += near.get(a, ())
            found = {deciding_rule(*parts("x://" + a))[1] for a in seen if a}
            verdict = "block" if "block" in found and "allow" not in found else "allow"
        out.append((page_id, *parts(url), rule, verdict))
    return out


def judged(spark, pages, redirects=()):
    rules = spark.createDataFrame(RULES, "decision string, rule string")
    pages = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, rule string").repartition(3)
    redirects = spark.createDataFrame(list(redirects), "source string, target string") if redirects else None
    return [tuple(r) for r in url_filter.judge_pages(pages, rules, run_folder(spark, "test"), redirects).collect()]


def test_rules_equal_plain_python(spark):
    urls = [None, "", "no scheme", "http://", "http://com", "https://com/", "HTTP://WWW.Example.COM/en/1", "http://www.example.com/EN/", "://x.net/es/",
            "http://a.example.com/en/?q#f", "http://www.example.com/en", "http://notexample.com/en/", "http://x.net/es", "http://x.net/fr/é",
            "http://a.b.com/xyz", "http://a.b.com/xz", "http://twice.org/", "http://sub.whole.org?x", "http://x.org#://y.net/es/", "http://é.ÉX.net/fr/",
            "http://x.net/es/" + "long/" * 20_000, "http://" + "a." * 2_000 + "net/es/", "http://same.org/", "http://same.org/"]
    pages = list(enumerate(urls)) + [(None, "http://x.net/es/"), (None, None), (2, "no scheme")]
    got = judged(spark, [(*p, None) for p in pages])
    assert sorted(got, key=str) == sorted(verdicts(pages, []), key=str)


def test_aliases_equal_walking_the_links(spark):
    rng = random.Random(3)
    site = lambda: rng.choice(["http://s{}.org/p", "https://S{}.org/p#top", "http://x.net/es/{}", "http://x.com/{}", "http://n{}.info/?a=1&b=2"]).format(rng.randrange(150))
    pages = [(i, site()) for i in range(300)]
    redirects = [(site(), site()) for _ in range(60)] + [(f"http://chain.org/{i}", f"http://chain.org/{i + 1}") for i in range(40)] + [
        ("http://chain.org/40", "http://x.net/fr/"), ("http://hub.org/", "http://x.net/fr/"), (None, "http://x.net/fr/"), ("http://chain.org/0", None)] + [
        (f"http://spoke.org/{i}", "http://hub.org/") for i in range(100)]
    pages += [(1000, "http://chain.org/0"), (1001, "http://spoke.org/7"), (1002, "http://spoke.org/700")]
    got = judged(spark, [(*p, None) for p in pages], redirects)
    assert sorted(got) == sorted(verdicts(pages, redirects))
    assert {r[0]: r[4] for r in got if r[0] >= 1000} == {1000: "block", 1001: "block", 1002: "allow"}


HEADS = {  # and whether they lead to a blocked page
    '<link rel="canonical" href="https://x.net/es/1">': True, "<LINK HREF='//x.net/es/1' REL='nofollow canonical'>": True,
    '<meta http-equiv="refresh" content="0; url=http://x.net/es/1">': True, "<link rel=canonical href=/blocked>": True,
    "<link rel=canonical href=blocked>": True, "<link rel=canonical href=?a=1&amp;b=2>": True, "<!-- <link rel=canonical href=/blocked> -->": False,
    '<a rel="canonical" href="/blocked">': False, '<link rel="stylesheet" href="/blocked">canonical': False, "<link rel=canonical href=mailto:x>": False}


def test_links_are_read_from_pages(spark):
    pages = [(i, f"http://q{i}.org/page", f"<html><head>\n{html}</head>") for i, html in enumerate(HEADS)]
    targets = [(f"http://q{i}.org/{x}", "http://x.net/es/1") for i in range(len(HEADS)) for x in ("blocked", "page?a=1&b=2")]
    assert {r[0]: r[4] == "block" for r in judged(spark, pages, targets)} == dict(enumerate(HEADS.values()))


def test_empty_table_gives_no_rows(spark):
    rules = spark.createDataFrame([], "decision string, rule string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_pages(pages, rules, run_folder(spark, "test")).count() == 0
