"""Address parsing, fixed rules and mined rules."""

from pyspark.sql import functions as F

from unfurl.llm import url_rules
from unfurl.llm.url_rules import FixedRule

RULES = [FixedRule("allow", "org"), FixedRule("block", "bad.org", "/es/"), FixedRule("block", "net", "/x")]


def test_parsing_and_the_longest_rule(frame):
    # Made-up addresses, with odd ones.
    expected = {
        "https://A.Bad.ORG/es/1?q#f": ("a.bad.org", "/es/1", "bad.org/es/"),
        "http://bad.org/ES/": ("bad.org", "/ES/", "org/"),
        "http://notbad.org/es/": ("notbad.org", "/es/", "org/"),
        "x://org?a=/es/": ("org", "", None),
        "//org/a": ("", "", None),
        "a://b.net/xy://c": ("b.net", "/xy://c", "net/x"),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = frame([(u, i, "x") for i, u in enumerate(expected)], "url string, page_id long, tokens string")
    found = {r.page_id: (r.host, r.path, r.rule) for r in url_rules.judge(pages, RULES).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_mined_rules_decide_other_addresses(frame):
    pages = [(i, f"http://{'casino' if i % 3 == 0 else 'news'}{'-win' if i % 2 else '-day'}.{'org' if i < 600 else 'com'}/{i}") for i in range(900)]
    fixed = [FixedRule("allow", "org"), *(FixedRule("block", f"casino-{x}.org") for x in ("win", "day"))]
    found = url_rules.judge(frame([*pages, pages[-1]], "page_id long, url string"), fixed)
    rows = found.where(F.col("rule").isNull()).collect()
    assert len(rows) == 301
    assert all(r.verdict == ("block" if r.page_id % 3 == 0 else "allow") for r in rows)
    assert {r.mined_rule for r in rows if r.verdict == "block"} == {"host:casino"}


def test_empty_table_and_no_fixed_rules(frame):
    assert url_rules.judge(frame([], "page_id long, url string"), RULES).count() == 0
    assert url_rules.judge(frame([(1, "http://a.b/")], "page_id long, url string"), []).first().verdict == "allow"
