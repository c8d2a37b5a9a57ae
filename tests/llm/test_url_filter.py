import pytest

from deliverylens.llm import url_filter

RULES = {"com/": "allow", "shop.com/en/": "block", "www.shop.com/en/": "allow", "net/es/": "block"}
#: Addresses made up for the test; half of them are unwanted.
WORDS = {1: ["casino", "poker", "pills", "jackpot", "bets"], 0: ["library", "garden", "physics", "museum", "weather"]}


def addresses(ends):
    return [(f"https://{a}-{b}.{end}/{a}/{i}", kind) for kind, words in WORDS.items() for a in words for b in words if a != b
            for i, end in enumerate(ends)]


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.train(spark.createDataFrame(addresses(["org", "info"]), "url string, unwanted int"))


def plain_parts(url):
    """Host and path of an address, cut by hand."""
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, rest = rest[:end], rest[end:]
    return "".join(c.lower() if c.isascii() else c for c in host), rest.split("?")[0].split("#")[0]


def plain_rule(host, path):
    fits = [r for r in RULES if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return max(fits, key=len, default=None)


def test_hosts_paths_and_rules_equal_a_plain_version(spark, model):
    urls = ["https://WWW.Shop.com/en/1?x=/y#z", "http://shop.com/en/", "http://a.shop.com/fr/", "http://ashop.com/en/", "http://b.net/es/4",
            "http://b.net/es", "http://com/", "http://com", "http://x.com?en/", "ftp://É.net/ES/", "shop.com/en/", "a://b://c/d", "://net/es/",
            "", None, "http://", "http:// b.net /es/\n1", "http://b.net/es/" + "long/" * 5_000, "http://b.net/es/4"]
    df = spark.createDataFrame([(i, url, "mine") for i, url in enumerate(urls)], "row int, url string, host string")
    got = url_filter.judge(df, model, RULES).orderBy("row").collect()
    assert [r.url for r in got] == urls and {r.host for r in got} == {"mine"}
    for r in got:
        host, path = plain_parts(r.url)
        rule = plain_rule(host, path)
        assert (r.address.host, r.address.path, r.address.rule) == (host, path, rule), r.url
        assert r.address.verdict == (RULES[rule] if rule else "block" if r.address.unwanted > 0.5 else "allow")


def test_unseen_addresses_are_judged_by_their_letters(spark, model):
    held_out = addresses(["test"])
    df = spark.createDataFrame([(f"http://my{url.removeprefix('https://')}", kind) for url, kind in held_out], "url string, kind int")
    got = url_filter.judge(df, model).collect()
    assert sum((r.address.verdict == "block") == r.kind for r in got) >= 0.95 * len(got)


def test_models_of_empty_or_one_sided_tables(spark, model):
    seen = spark.createDataFrame([("http://a.org/b",), (None,)], "url string")
    for rows, verdict in (([], "allow"), ([("http://a.org/", 1)] * 9, "block"), ([("http://a.org/", None)], "allow")):
        one = url_filter.train(spark.createDataFrame(rows, "url string, unwanted int"))
        assert {r.address.verdict for r in url_filter.judge(seen, one).collect()} == {verdict}
    assert url_filter.judge(seen.limit(0), model, RULES).collect() == []


def test_no_python_and_no_shuffle(spark, model):
    df = spark.createDataFrame([("http://a.org/b",)], "url string")
    plan = url_filter.judge(df, model, RULES)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
