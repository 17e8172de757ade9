import re

from tillwatch.llm.url_filter import RULES, declared_links, filter_urls

SCHEMA = "page_id long, url string, html string, host string, rule int"


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), re.match(r"[^?#]*", rest[len(host):])[0]


def plain_rule(host, path):
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def judge(table, rows):
    pages = table([(i, u, h, "clash", 1) for i, (u, h) in enumerate(rows)], SCHEMA)
    return {r["page_id"]: r for r in filter_urls(pages, declared_links(pages)).collect()}


def test_rules_on_odd_urls(table):
    hosts = ["Example.ORG", "m.example.org", "notexample.org", "example.com", "com", "a.b.com", "org", "", "exämple.org:80"]
    paths = ["", "/", "/es/", "/es", "/en/1x?q=/es/", "/en/2#top", "/fr/a", "/de/\n", "/DE/", "?x=://b.org/", "#a", "/a://x/"]
    urls = [f"{s}://{h}{p}" for s in ("http", "x?y") for h in hosts for p in paths]
    urls += [None, "", "no scheme", "/de/", "://com/de/", "a\nb://com/de/", "mailto:x@y.org"]
    got = judge(table, [(u, None) for u in urls])
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path = plain_parts(url)
        rule = plain_rule(host, path)
        want = (host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow")
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == want


def test_decisions_reach_aliases(table):
    link = lambda to: f'<head><link href="{to}" rel="canonical"></head>'
    moved = lambda to: f"<META http-equiv='Refresh' content='0; url={to}'>"
    rows = [
        ("http://a.net/x", moved("https://b.net/y")),  # 0: redirects to 1
        ("https://b.net/y#part", link("//shop.com/de/1")),  # 1: another name of a blocked page
        ("http://c.net/", link("http://shop.com/de/2")),  # 2: tied to a blocked and an allowed page
        ("http://d.net/", moved("http://c.net/") + link("http://www.example.org/ok")),  # 3
        ("http://e.net/1", link("/2")),  # 4: tied to an undecided page
        ("http://shop.com/de/2", link("http://www.example.org/ok")),  # 5: its own rule comes first
        ("http://f.net/", "<link rel=stylesheet href=http://shop.com/de/1>"),  # 6
        ("http://a.net/x", None),  # 7: the same page as 0
    ]
    got = judge(table, rows)
    assert [got[i]["verdict"] for i in range(8)] == ["block", "block", "allow", "allow", "allow", "block", "allow", "block"]
    assert [got[i]["via_alias"] for i in range(8)] == [True, True, True, True, False, False, False, True]


def test_empty_table(table):
    assert judge(table, []) == {}
