import itertools
import random

from starloom.llm.url_rules import judge_urls


def by_definition(url, rules):
    """(host, path, rule, verdict) by trying every rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_every_url_gets_its_longest_rule(spark):
    rng = random.Random(7)
    hosts = [".".join(p) for n in (1, 2, 3) for p in itertools.product(("a", "b", "ab"), repeat=n)]
    paths = ["", "/", "/a", "/a/", "/a/b", "/ab", "/b"]
    rules = {(rng.choice(hosts), rng.choice(paths)): rng.choice(("allow", "block")) for _ in range(40)}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(('', '?a=/b', '#/x'))}" for _ in range(500)]
    urls += [None, "", "a/b", "x://", "https://A.B/a://b", "http://b.ab?x", "http://zz.b\n/a", *urls[:5]]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "key int, url string, verdict string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.key: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, table).collect()}
    expected = {i: by_definition(u, rules) for i, u in enumerate(urls)}
    # Rules of equal length on different hosts may both fit; then any of them may win.
    for i, (host, path, rule, verdict) in expected.items():
        assert got[i][:2] == (host, path)
        assert len(got[i][2] or "") == len(rule or "")
        if got[i][2] == rule:
            assert got[i][3] == verdict
    assert len(got) == len(urls)


def test_repeated_rules_and_empty_tables(spark):
    pages = spark.createDataFrame([("http://x.org/a",)] * 2, "url string")
    rules = spark.createDataFrame([("ORG", "/", "allow"), ("org", "/", "block")], "host string, path string, verdict string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, rules).collect()] == [("org/", "block")] * 2
    assert [r.verdict for r in judge_urls(pages, rules.limit(0)).collect()] == ["allow"] * 2
    assert judge_urls(pages.limit(0), rules).count() == 0
