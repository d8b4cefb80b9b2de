import random

from keyfall.llm import url_filter

# Made-up addresses with the host, path and rule they must get.
CASES = {
    None: ("", "", None), "": ("", "", None), "no scheme/net/": ("", "", None), "://": ("", "", None),
    "http://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/"),
    "http://example.net/En/": ("example.net", "/En/", "net/"),
    "http://notnet/a": ("notnet", "/a", None), "http://net/": ("net", "/", "net/"), "http://x.net": ("x.net", "", None),
    "https://x.org/fr/a": ("x.org", "/fr/a", "org/fr/"), "https://x.org/de/a": ("x.org", "/de/a", None),
    "https://m.example.com/de/?q=://b.net/": ("m.example.com", "/de/", "example.com/de/"),
    "https://badexample.com/de/": ("badexample.com", "/de/", None), "x://u@h:80/p#/q": ("u@h:80", "/p", None),
}


def test_hosts_paths_and_rules(spark):
    rows = [(i, url) for i, url in enumerate(CASES)] * 2
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string")).collect()
    assert len(got) == len(rows)
    verdicts = {rule: verdict for verdict, rule in url_filter.RULES}
    for r in got:
        host, path, rule = list(CASES.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdicts.get(rule, r.verdict) and r.verdict in ("allow", "block")


def test_models_tell_apart_what_the_rules_teach(spark):
    rng = random.Random(4)

    def name(letters):
        return "".join(rng.choice(letters) for _ in range(12))

    urls = [f"http://{name('abcde')}.good/{name('abcde')}" for _ in range(200)]
    urls += [f"http://{name('vwxyz')}.bad/{name('vwxyz')}" for _ in range(200)]
    urls += [f"http://{name(s)}.other/{name(s)}" for s in ("abcde", "vwxyz") for _ in range(50)]
    rules = (("allow", "good/"), ("block", "bad/"))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules=rules).collect()}
    right = sum(got[400 + i] == ("allow" if i < 50 else "block") for i in range(100))
    assert right >= 95


def test_empty_table(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id bigint, url string")).count() == 0
