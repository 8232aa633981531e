"""Rules for page addresses against SQL and against testing every rule on every address."""

from __future__ import annotations

import random
import re

import pytest

from fleetlake.llm import url_filters
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_pages_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(url_filters.page_verdicts(spark, data_dir), url_filters.PAGE_VERDICTS_SQL, data_dir) > 200


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    table = spark.createDataFrame(rules, "rule string, verdict string")
    return {r.page_id: r for r in url_filters.judge(pages, table).collect()}


def fits(rule, host, path):
    head, slash, tail = rule.partition("/")
    if "*" not in rule:
        return (host == head or host.endswith("." + head)) and path.startswith(slash + tail)
    body = ".*".join(map(re.escape, rule.split("*")))
    return re.match(r"(?s)(?:[^/]*\.)?" + body, host + path) is not None


def test_odd_addresses(spark):
    urls = [None, "", "no address", "http://", "https://EXAMPLE.com", "ftp://a.Com/X?://b.net/", "x://a?b/c", "x://y#/z",
            "http://com/", "http://xcom/", "http://a.com.net/com/", "http://b/a.com/", "http://é.com/ü\nv", "://k.com//"]
    got = judged(spark, urls, [("com/", "block"), ("com/", "block"), ("xcom", "block"), ("", "block"), (None, "allow"),
                               ("b/", "maybe"), ("k.com//", None)])
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(got.items())] == [
        ("", "", None, "allow")] * 4 + [
        ("example.com", "", None, "allow"), ("a.com", "/X", "com/", "block"), ("a", "", None, "allow"),
        ("y", "", None, "allow"), ("com", "/", "com/", "block"), ("xcom", "/", "xcom", "block"),
        ("a.com.net", "/com/", None, "allow"), ("b", "/a.com/", None, "allow"),
        ("é.com", "/ü\nv", "com/", "block"), ("k.com", "//", "com/", "block")]
    assert judged(spark, ["http://a.com/"], [])[0].verdict == "allow"
    assert judged(spark, [], [("com/", "block")]) == {}


def test_equals_testing_every_rule(spark):
    draw = random.Random(3)
    words = ["a", "b", "com", "en", "ab", "x-y", "a.b", "pi", "pills", "é", "(1)", "$", "A"]

    def some(joint, most):
        return joint.join(draw.choice(words) for _ in range(draw.randint(1, most)))

    urls = [f"http://{some('.', 4)}/{some('/', 3)}" for _ in range(400)]
    rules = {f"{some('.', 2).lower()}/{draw.choice(['', some('/', 2), some('/', 2) + '/'])}" for _ in range(60)}
    rules |= {draw.choice(["*{}*", "{}*", "*{}/", "{}*{}/*"]).format(some("-", 1), some("/", 2)) for _ in range(40)}
    rules = [(r, draw.choice(["allow", "block"])) for r in sorted(rules)]
    got = judged(spark, urls, rules)
    for i, url in enumerate(urls):
        host, path = re.fullmatch(r"http://([^/]*)(.*)", url).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [(("*" not in r), len(r), v, r) for r, v in rules if fits(r, host, path)]
        site, _, verdict, rule = max(fitting, default=(True, 0, "allow", None))
        assert (got[i].rule or got[i].pattern, got[i].verdict) == (rule, verdict), url
        assert (got[i].rule is None) == (rule is None or not site)
