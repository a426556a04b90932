"""Listing-page extraction, item counts and the crawler's pagination cutoff."""
from slabflow.sources.html import page_items

GOLDEN = """<ul class="nav"><li>Home</li></ul>
<ul class="grid productlist">
  <li><a href="/skip">x</a><a title="t" href="/p/1"></a>
    <div class="imgbox"><img src="lazy.gif" data-echo="https://img.example.com/1.png"></div>
    <div class="pname"> Carrara White Marble </div>
    <p class="thickness">Thickness：18mm(±1mm)</p>
    <span class="price">$<b>45.50</b></span><p class="size">120㎡</p></li>
  <li><a title="t" href="/p/2"></a><div class="pname">Nero <b>Granite</b></div></li>
  <li><a title="t"></a><div class="imgbox"><img src="x.png"></div></li>
</ul>
<ul class="productlist"><li>ignored</li></ul>"""


def test_golden_page():
    found, items = page_items(GOLDEN)
    assert found
    assert [(i["name"], i["price_raw"], i["stock_raw"], i["thickness_raw"], i["href"], i["image_url"]) for i in items] == [
        ("Carrara White Marble", "$45.50", "120㎡", "Thickness：18mm(±1mm)", "/p/1", "https://img.example.com/1.png"),
        ("NeroGranite", "", "", "", "/p/2", ""),
        ("", "", "", "", None, ""),
    ]


def test_nested_items_entities_and_unclosed_tags():
    html = ('<div><ul class="productlist x"><li><div class="pname">A&amp;B&nbsp;</div>'
            '<ul><li><span class="badge">new</span></li></ul></li>'
            '<li><a title="" href="/q?a=1&amp;b=2"><div class="pname"> Two <i>Words</i> '
            '</div></ul><li>outside</li>')
    found, items = page_items(html)
    assert found
    assert [i["name"] for i in items] == ["A&B", "", "TwoWords"]
    assert items[2]["href"] == "/q?a=1&b=2"


def test_no_container_and_token_match():
    assert page_items('<ul class="productlists"><li>x</li></ul>') == (False, [])
    assert page_items("<p>check page</p>") == (False, [])
    found, items = page_items('<ul class="productlist"></ul>')
    assert found and items == []


def _page(listing, page, status, n):
    if status is None:
        return (listing, page, None, None)
    items = "".join(f'<li><div class="pname">i{k}</div></li>' for k in range(n))
    return (listing, page, status, f'<ul class="productlist">{items}</ul>')


def test_catalog_of_a_small_crawl(spark):
    # A made-up crawl of two listings; the first one's third page differs in length and is its last.
    def page(listing, number, *items):
        html = "".join(f'<li>{f'<a title="t" href="{href}"></a>' if href else ""}<div class="imgbox"><img data-echo="{photo}"></div><div class="pname">{name}</div>'
                       f'<p class="thickness">Thickness：18mm(±1mm)</p><span class="price">$45.50</span><p class="size">120㎡</p></li>' for name, href, photo in items)
        return listing, number, 200, f'<ul class="productlist">{html}</ul>'

    import datetime as dt

    import numpy as np

    from slabflow.plans.pages import build_catalog_from
    from tests.test_images import make_png
    pages = [page(2, 1, ("Nero Granite", "/n", "p1")), page(1, 2, ("Marble one", "/b", "p1"), ("White Onyx", "/a", "")),
             page(1, 1, ("Blue Marble", "/a", "p1"), ("Slab", None, "p2")), page(1, 3, ("Pink Onyx", "/c", "p9")), page(1, 4, ("Red Onyx", "/d", "p9"))]
    red = make_png(np.full((50, 50, 3), (255, 0, 0), dtype=np.uint8), 2)
    fetches = spark.createDataFrame([("p1", 200, red, dt.datetime(2026, 11, 2)), ("p2", 404, None, dt.datetime(2026, 11, 2))],
                                    "image_url STRING, status INT, body BINARY, fetched_at TIMESTAMP_NTZ")
    listings = spark.createDataFrame([(1, "https://www.one.com"), (2, "https://www.two.com")], "listing_id BIGINT, origin STRING")
    catalog = build_catalog_from(spark.createDataFrame(pages, "listing_id BIGINT, page_no INT, status INT, html STRING"), listings, fetches, "2026-11-02 10:00:00")
    got = sorted(tuple(r) for r in catalog.collect())
    run, rest = dt.datetime(2026, 11, 2, 10), (120.0, 18.0, 1.0, 45.5)
    assert got == [
        (0, run, "one", "Blue Marble", "Мрамор", "Синий", *rest, "https://www.one.com/a", "p1", bytearray(red)),
        (1, run, None, "Slab", "", "", *rest, "", "p2", None),
        (2, run, "one", "Marble one", "Мрамор", "Красный", *rest, "https://www.one.com/b", "p1", bytearray(red)),
        (4, run, "one", "Pink Onyx", "Оникс", "Розовый", *rest, "https://www.one.com/c", "p9", None),
        (5, run, "two", "Nero Granite", "Гранит", "Красный", *rest, "https://www.two.com/n", "p1", bytearray(red))]
