"""News pages and links on small made-up pages."""

import datetime

import pytest

from lexigroup.functions.html import read_article, read_page

DAY = datetime.datetime(2020, 1, 1)
NEWS = "page_id long, url string, fetched_at timestamp, html string"


@pytest.mark.parametrize("declaration", ["<![foo[x]]>", "<![ endif]>", "<![", "<![CDATA[x]]>", "<!doctype", "<?php ?>"])
def test_odd_declarations_stop_no_reader(declaration):
    html = f"<p>one</p>{declaration}<p>two <a href='x'>link</a></p>"
    assert read_page(html).paragraphs[0] == "one"
    assert read_article(html).paragraphs[0] == "one"


def test_links_inside_an_element():
    html = (
        "<a href='0'></a><div class='body wide'><p><a href='1'></a><ul><li><a href='2'></a><li><a href='3'></a></ul>"
        "<section><span class='body'><a href='4'></a></section></div><a href='5'></a><p class=note><a href='6'></a><p><a href='7'></a>"
    )
    inside = lambda parent: "".join(a["href"] for a in read_page(html, "", parent).links if a["inside"])
    assert inside(None) == "01234567"
    assert inside("body") == "1234"
    assert inside("li") == "23"
    assert inside("note") == "6"
    assert inside("p") == "1234567"
    assert "".join(href for href, _ in read_article(html, "body").links) == "1234"
