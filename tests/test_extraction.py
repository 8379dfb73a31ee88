"""Record extraction from hand-written pages (made up for the tests)."""

import datetime as dt

import pandas as pd
from tessera.operators.links import follow_links

T = dt.datetime(2024, 1, 1)
SCHEMA = "url string, html string, fetched_at timestamp, status int"

SHOP = (
    '<html><body><div class="row product"><h3 class="mb-0">Outside</h3></div>'
    '<div class="products-wrap">'
    '<div class="row product"><div class="col-2 thumbnail"><img src="/a.jpg"></div>'
    '<h3 class="mb-0"> Tea &amp; co </h3><div class="col-2 price-wrap">$1.00</div></div>'
    '<div class="product row"><h3 class="mb-0"></h3></div>'
    "</div></body></html>"
)
BOOKS = (
    '<html><body><div class="book-item__inner"><a class="book-item__title">Книга</a>'
    '<div class="rating-value">4.1</div><a class="icon-added-grey">5</a><a class="icon-read-grey">6</a></div>'
    '<div class="book-item__inner"><p>unclosed <b>bold</div></body></html>'
)
QUOTES = (
    "<html><head><script>var s='</p>';</script></head><body>"
    '<div class="quote"><span class="text">“Own” <b>child</b></span>'
    '<span>by <small class="author">Ann</small> <a href="/author/Ann/">(about)</a></span>'
    '<a class="tag">x</a><a class="tag">y</a></div>'
    '<div class="quote"><span class="text">Second</span><span>by <small class="author">Bob</small></span></div>'
    '<ul class="pager"><li class="next"><a href="/page/2/">Next</a></li></ul></body></html>'
)
AUTHOR = (
    '<html><body><span class="author-born-date">May 1, 1900</span><p>'
    '<div class="author-description">\n  Line one.\n  <i>skip</i> Line two.\n</div></body></html>'
)


def brute_force(edges, seeds):
    nxt = dict(edges)
    out = set()
    for s in seeds:
        seen, cur, hops = set(), s, 0
        while cur is not None and cur not in seen:
            seen.add(cur)
            out.add((s, cur, hops))
            cur, hops = nxt.get(cur), hops + 1
    return out


def test_link_following_matches_brute_force(spark):
    chain = [(f"p{i}", f"p{i + 1}") for i in range(1, 40)]
    loop = [("q1", "q2"), ("q2", "q3"), ("q3", "q1")]
    tail_into_loop = [("r1", "q2")]
    self_loop = [("s1", "s1")]
    edges = chain + loop + tail_into_loop + self_loop
    seeds = ["p1", "p20", "q1", "r1", "s1", "lonely"]
    got = follow_links(
        spark.createDataFrame(edges, "url string, next_url string"),
        spark.createDataFrame([(s,) for s in seeds], "seed_url string"),
    ).collect()
    assert {tuple(r) for r in got} == brute_force(edges, seeds)
