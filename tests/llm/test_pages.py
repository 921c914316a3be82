"""Main texts of made-up sites, and URL rules against a plain search of all rules."""

import re

from lendflow.llm import url_filter
from lendflow.llm.html_text import extract_text
from lendflow.llm.url_filter import judge_urls

PAGES = "page_id long, url string, html string, text string"


def test_main_text(spark):
    words = lambda i: f"Story {i} tells of t{i}a &amp; t{i}b"
    site = lambda i: (
        f"<html><head><title>T{i}</title><script>var a='</p>';</script></head><body><nav><a href='x>y'>Menu {i}</a></nav>"
        f"<div class='cookie-notice'>We use {i}</div><main><h1>Head {i}</h1><p>{words(i)}<br>more\n\n text<p>Second <b>b</b>old &#233;{'<p>same' * 3}"
        f"<div class=\"comments\"><p>Reader {i} says hi</div></main><aside>Side {i}</aside><footer>Foot {i}</footer>"
    )
    plain = lambda i: f"<div id=menu>Home {i}</div><div class=story><h2>H{i}</h2><p>Long body text number {i} {'x' * i}</p></div><form>Your mail {i}</form>"
    rows = [(i, f"https://a.example/{i}", site(i), "old") for i in range(12)] + [(100 + i, f"http://B.example/{i}", plain(i), None) for i in range(12)]
    rows += [(200, None, site(7), None), (201, "https://a.example/n", None, None), (202, "https://a.example/e", "", None), (203, "https://lone.example/", "just text < 3", None), (204, "x", "<p>", None)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES).repartition(4)).collect()}
    body = lambda i: f"Head {i} Story {i} tells of t{i}a & t{i}b more text Second bold é same same same"
    assert [got[i] for i in range(12)] == [body(i) for i in range(12)] and got[200] == body(7)
    assert [got[100 + i] for i in range(12)] == [f"H{i} Long body text number {i} {'x' * i}".strip() for i in range(12)]
    assert (got[201], got[202], got[203], got[204]) == ("", "", "just text < 3", "")
    assert extract_text(spark.createDataFrame([], PAGES)).count() == 0


def test_short_texts_beside_the_longest_one_are_kept(spark):
    lead = lambda i: f"Lead {i}" if i % 2 else ""
    post = lambda i: (
        f"<div class=top>Welcome to <a href=/>our site</a></div><div class=page><div class=post><h1>Title {i}</h1><div class=lead>{lead(i)}</div>"
        f"<div class=entry><p>{f'Long text {i} ' * 40}</p></div><div class=legal><p>All rights <b>reserved</b></p></div></div></div><div class=sidebar>Side {i}</div>"
    )
    # On one page of this host most text stands beside what is longest on the others.
    odd = "<div class=page><div class=post><h1>Title 99</h1><div class=lead>Nearly everything is here</div><div class=entry><p>Short</p></div></div></div>"
    copy = lambda i: f"<div class=story><p>{'One text for all pages ' * 30}</p></div><div class=date>{i}</div>"
    rows = [(i, f"http://a.example/{i}", post(i), None) for i in range(12)] + [(99, "http://a.example/99", odd, None)] + [(100 + i, f"http://b.example/{i}", copy(i), None) for i in range(12)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES).repartition(4)).collect()}
    assert [got[i].split() for i in range(12)] == [f"Title {i} {lead(i)} {f'Long text {i} ' * 40}".split() for i in range(12)]
    assert got[99] == "Title 99 Nearly everything is here Short"
    assert all(got[100 + i].startswith("One text for all pages") for i in range(12))


def test_odd_markup(spark):
    deep = {
        "<font>" * 100_000 + "all <b>of</b> it": "all of it",
        "<div>" * 5_000 + "one<div>two</div>three" + "</div>" * 5_000 + "<p>four": "one two three four",
        "<form action=x><div class=nav>Menu</div><h1>Whole page</h1><p>stands in one form</p><input value=y></form>": "Whole page stands in one form",
        "<p title=it's>Hello it's me</p><p title=\"a>b\">and <a href='>'>more</a></p>": "Hello it's me and more",
        "<div class='ad-300x250'>Buy this</div><div id=post-17><p>Real text</p></div><div class=comment-3>Me too</div>": "Real text",
        "<header>Site</header><article><header><h1>Headline</h1></header><p>Story</p></article>": "Headline Story",
        "</b></i>" * 50_000 + "<p>end": "end",
        '<p class="open>no end': "",
    }
    rows = [(i, f"http://host{i}.example/", html, None) for i, html in enumerate(deep)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert [got[i] for i in range(len(deep) - 1)] == list(deep.values())[:-1]


def test_url_rules(spark, rng, monkeypatch):
    monkeypatch.setattr(url_filter, "BLOCK_RULES", 7)
    hosts = [".".join(rng.choice(["a", "b", "com", "net"]) for _ in range(rng.randint(1, 4))) for _ in range(30)]
    paths = ["/", "", "/x/", "/x/y", "/xy"]
    rules = list({(rng.choice(hosts), rng.choice(paths)): None for _ in range(40)})
    rules = [(h, p, rng.choice(["allow", "block"])) for h, p in rules]
    urls = [f"http://{rng.choice(hosts).upper()}{rng.choice(paths)}{rng.choice(['', 'z', '?/x/', '#a'])}" for _ in range(300)] + [None, "", "no-scheme/x", "http://", "a://b.com"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame(rules * 2, "host string, path string, action string")).collect()
    for row in got:
        rest = (urls[row.page_id] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path, host = re.match(r"[^?#]*", rest[len(host) :])[0], host.lower()
        fits = [(len(h + p), len(h), h + p, a) for h, p, a in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want = max(fits, default=(0, 0, None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, want[2], want[3]), urls[row.page_id]


def test_urls_without_rules_and_rules_without_urls(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (1, "http://a.com/x"), (None, None)], "page_id long, url string")
    rules = spark.createDataFrame([("a.com", "/", "block"), ("a.com", "/", "allow"), (None, None, None)], "host string, path string, action string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, rules.limit(0), default="block").collect()] == [(None, "block")] * 3
    assert sorted((r.rule or "", r.verdict) for r in judge_urls(pages, rules).collect()) == [("", "allow"), ("a.com/", "allow"), ("a.com/", "allow")]
    assert judge_urls(pages.limit(0), rules).count() == 0
