import random
import re

from ledgerflow.llm.url_rules import ALLOW, BLOCK, Rule, judge_urls


def plain_verdict(url, rules):
    """Check every rule in turn."""
    at = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), at[1]), at[2]) if at else ("", "")
    fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: (len(r.text), len(r.host)), default=None)
    return host, path, best and best.text, best.verdict if best else ALLOW


def test_verdicts_equal_a_check_of_every_rule(spark):
    rng = random.Random(2)
    labels, folders = ["a", "b", "ab", "com", "é"], ["x", "xy", "y"]
    host = lambda most: ".".join(rng.choice(labels) for _ in range(rng.randrange(1, most)))
    path = lambda: "/" + "".join(rng.choice(folders) + "/" for _ in range(rng.randrange(3)))
    distinct = {(host(4), path()): rng.choice([ALLOW, BLOCK]) for _ in range(40)}
    rules = [Rule(verdict, *at) for at, verdict in distinct.items()]
    urls = [f"{rng.choice(['http', 'HTTPS'])}://{host(6).upper()}{path()}{rng.choice(['', '?q=/x/', '#/x'])}" for _ in range(400)]
    urls += [None, "", "no scheme", "://", "http://com", "http://com?x://b", "http://.com/x/", "http://user@a.com:80/x/", "http://com./", "a\nb://com/x/\ny", urls[0]]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/", "own")], "page_id long, url string, `key` string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, []).collect()] == [(None, ALLOW)]
    assert judge_urls(pages.limit(0), [Rule(BLOCK, "com")]).count() == 0
