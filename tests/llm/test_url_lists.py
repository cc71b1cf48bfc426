"""Dated list entries against captures, compared with a replay of all changes."""

import random
from datetime import datetime, timedelta

from headway.llm.url_lists import filter_urls

CHANGES = "list string, domain string, changed_at timestamp, listed boolean"


def test_captures_meet_the_entries_of_their_time(spark):
    draw = random.Random(6)
    day = [datetime(2024, 1, 1) + timedelta(days=i) for i in range(30)]
    changes = {(draw.choice("ab"), draw.choice(("bad.org", "x.bad.org", "org", "ok.com")), draw.choice(day)): draw.random() < 0.6 for _ in range(40)}
    entries = [(*k, v) for k, v in changes.items()] * 2 + [("a", None, day[0], True), ("a", "ok.com", None, True)]
    urls = ["http://x.bad.org/p?q=1", "https://BAD.org:80", "http://notbad.org/", "http://ok.com/a", "no url", None, "http://a b/", ""]
    captures = [(i, draw.choice(urls), draw.choice([*day, None])) for i in range(300)]

    def blocked(url, at):
        host = {"http://x.bad.org/p?q=1": "x.bad.org", "https://BAD.org:80": "bad.org", "http://notbad.org/": "notbad.org", "http://ok.com/a": "ok.com"}.get(url)
        found = set()
        for name, domain in {k[:2] for k in changes} if host and at else ():
            past = [(t, v) for (n, d, t), v in changes.items() if (n, d) == (name, domain) and t <= at]
            if past and max(past)[1] and (host == domain or host.endswith("." + domain)):
                found.add((name, domain))
        return sorted({n for n, _ in found}), sorted({d for _, d in found})

    rows = filter_urls(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(entries, CHANGES)).collect()
    got = {r.page_id: (r.lists, r.domains) for r in rows}
    assert len(rows) == 300 and got == {i: blocked(u, t) for i, u, t in captures}
    assert all(r.blocked == bool(r.lists) for r in rows)


def test_hosts_of_urls_that_are_not_strictly_valid(spark):
    hosts = {f"http://Casino.example.com{rest}": "casino.example.com" for rest in
             ("/a?x=1|2", "/a b", "/50%off", ".", "./a", ":80/a", "?to=http://ok.com/", "#//ok.com", "\\a", " ", "/a@ok.com", "")}
    hosts |= {"http://my_casino.example.com/": "my_casino.example.com", "//casino.example.com/a": "casino.example.com",
              "https://me:word@casino.example.com:8080/a": "casino.example.com",  # made-up user info
              "http://[2001:DB8::1]:80/a": "[2001:db8::1]", "http:///a": None, "/a//b": None, "casino": None, "": None}
    captures = spark.createDataFrame([(u, u, datetime(2024, 1, 2)) for u in hosts], "page_id string, url string, fetched_at timestamp")
    entries = spark.createDataFrame([("a", "example.com", datetime(2024, 1, 1), True)], CHANGES)
    rows = filter_urls(captures, entries).collect()
    assert {r.page_id: r.host for r in rows} == hosts
    assert all(r.blocked == (r.host or "").endswith("example.com") for r in rows)


def test_no_captures_and_no_entries(spark):
    captures = spark.createDataFrame([(1, "http://a.org", datetime(2024, 1, 1))] * 2, "page_id long, url string, fetched_at timestamp")
    assert [r.blocked for r in filter_urls(captures, spark.createDataFrame([], CHANGES)).collect()] == [False, False]
    assert filter_urls(captures.limit(0), spark.createDataFrame([], CHANGES)).count() == 0


def test_a_host_with_most_captures_is_dealt_over_groups(spark):
    at = datetime(2024, 1, 2)
    captures = spark.createDataFrame([(i, "http://a.bad.org/", at) for i in range(2000)] + [(2000, "http://ok.org/", at)],
                                     "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([("a", "bad.org", datetime(2024, 1, 1), True)], CHANGES)
    rows = filter_urls(captures, entries).collect()
    assert sorted(r.page_id for r in rows) == list(range(2001)) and [r.page_id for r in rows if not r.blocked] == [2000]
