"""URL rules against a plain loop, and templates learned from labelled pages."""

import re

from ferry.llm import urls
from ferry.llm.urls import RULES, judge_urls, path_templates

SCHEMA = "page_id long, url string, host string, verdict string"

URLS = [
    None, "", "no scheme/path", "http://", "HTTP://Shop.Example.COM/en/5?x=1#y", "https://www.example.com/en/5",
    "https://a.www.example.com/en/", "https://example.com/en", "http://com/x", "http://xcom/", "http://a.com",
    "https://b.example.net/es/1.html", "https://b.example.net/fr/", "https://b.example.net/en/7/",
    "https://net/es/a://b/c", "ftp://é.ÉX.org/Weg/?q#f", "x://h?://y/z", "x://h.com/a\nb/c?d", "http://a.org//x///12/",
]


def brute(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [
        (len(rule), rule, verdict) for verdict, rule in RULES
        if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])
    ]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_match_brute_force(spark):
    pages = spark.createDataFrame([(i, url, "x", None) for i, url in enumerate(URLS + URLS[:3])], SCHEMA)
    found = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(found) == len(URLS) + 3
    for i, url in enumerate(URLS):
        host, path, rule, verdict = brute(url)
        row = found[i]
        assert (row.host, row.path, row.rule) == (host, path, rule), url
        assert row.verdict == (verdict or "allow")


def test_varied_levels_become_wildcards(spark):
    rows = [("h.org", f"/ads/{i}/view", "block") for i in range(30)]
    rows += [("h.org", f"/news/{i}/view", "allow") for i in range(30)]
    rows += [("h.org", f"/user{chr(97 + i % 26)}{chr(97 + i // 26)}/home", None) for i in range(80)]
    rows += [("h.org", "/ads/999/view", None), ("h.org", "/" + "a/" * 20, None), ("other.org", "/ads/1/view", None)]
    found = {(r.host, r.path): r for r in path_templates(
        spark.createDataFrame(rows, "host string, path string, verdict string")).collect()}
    assert len(found) == len(rows)
    # However many children the first level has, blocked and good branches stay apart.
    assert found["h.org", "/ads/999/view"].template == found["h.org", "/ads/3/view"].template
    assert found["h.org", "/ads/999/view"].purity < 0.1 < 0.9 < found["h.org", "/news/3/view"].purity
    assert found["h.org", "/userab/home"].purity == 0.5
    assert found["other.org", "/ads/1/view"].purity == 0.5
    assert found["h.org", "/" + "a/" * 20].template == "/" + "/".join("a" * 20)


def test_blocked_branches_merge_and_good_ones_stay_apart(spark):
    rows = [("h.org", f"/{a}/{i}", v) for a, v in (("x", "block"), ("y", "block"), ("good", "allow")) for i in range(40)]
    rows += [("h.org", "/x/900", None), ("h.org", "/good/900", None)]
    found = {r.path: r for r in path_templates(
        spark.createDataFrame(rows, "host string, path string, verdict string")).collect()}
    assert found["/x/900"].purity < 0.1 < 0.9 < found["/good/900"].purity


def test_verdicts_do_not_depend_on_the_number_of_siblings(spark):
    words = [a + b for a in "ghijklmn" for b in "abcdefgh"]
    pages = {
        f"http://h{count}.net/{word}/{i}" for count in (50, 51, 64)
        for word in ["es", "fr", "en", *words[: count - 3]] for i in range(5)
    }
    found = judge_urls(spark.createDataFrame([(i, url, "", None) for i, url in enumerate(pages)], SCHEMA)).collect()
    assert len(found) == 5 * (50 + 51 + 64)
    for row in found:
        assert row.verdict == ("block" if row.path[:4] in ("/es/", "/fr/") else "allow"), row


def test_numbers_with_many_paths_but_no_labels_stay_out_of_a_blocked_wildcard(spark):
    branches = (("v1", "block", 40), ("v2", None, 60), ("v3", None, 1))
    rows = [("h.org", f"/{name}/{i}", verdict) for name, verdict, count in branches for i in range(count)]
    found = {r.path: r.purity for r in path_templates(
        spark.createDataFrame(rows, "host string, path string, verdict string")).collect()}
    assert found["/v1/0"] == found["/v3/0"] < 0.1
    assert found["/v2/0"] == 0.5


def test_branches_that_part_deep_down_are_told_apart(spark):
    deep = "/a" * 10
    rows = [("h.org", f"{deep}/{name}/{i}", v) for name, v in (("ads", "block"), ("news", "allow")) for i in range(40)]
    rows += [("h.org", f"{deep}/ads/900", None), ("h.org", f"{deep}/news/900", None), ("h.org", deep, None)]
    found = {r.path: r for r in path_templates(
        spark.createDataFrame(rows, "host string, path string, verdict string")).collect()}
    assert len(found) == len(rows)
    assert found[f"{deep}/ads/900"].purity < 0.1 < 0.9 < found[f"{deep}/news/900"].purity


def test_new_words_join_a_level_of_ever_new_words(spark):
    # made-up shop pages: each has a name of its own
    rows = [("h.org", f"/ads/{chr(97 + n % 26)}{chr(97 + n // 26)}-pills", "block") for n in range(200)]
    rows += [("h.org", "/ads/new-pills", None), ("h.org", "/ads/123", None), ("h.org", "/about", None)]
    # Users' pages are new words too, but the few labels beside them say nothing about them.
    rows += [("u.org", f"/user{chr(97 + n % 26)}{chr(97 + n // 26)}", "block" if n < 20 else None) for n in range(200)]
    found = {r.path: r.purity for r in path_templates(
        spark.createDataFrame(rows, "host string, path string, verdict string")).collect()}
    assert found["/ads/new-pills"] == found["/ads/123"] < 0.1 and found["/about"] == 0.5
    assert found["/userrh"] == 0.5


def test_rounds_follow_branches_not_depth(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(urls, "_branch", lambda tree, branch=urls._branch: rounds.append(1) or branch(tree))
    rows = [("h.org", "/a" * 300 + f"/{name}" + "/b" * 300, verdict) for name, verdict in (("x", "block"), ("y", None))]
    found = path_templates(spark.createDataFrame(rows, "host string, path string, verdict string")).collect()
    assert len(found) == 2 and len(rounds) <= 2


def test_no_rows(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0
