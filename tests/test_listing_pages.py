"""Page reading on small made-up pages: headers, attachments, nested tables, odd links and dates."""

import datetime

from lexigroup.functions.html import page_text, read_page
from lexigroup.functions.text import date_from_url

BASE = "https://x.example.gov/list"


def test_nested_table_keeps_outer_numbers_and_text():
    html = "<table><tr><td>a<table><tr><td>b</td></tr></table>c</td></tr><tr><td>d</td></tr></table>"
    rows = [(r["table_no"], r["row_no"], r["cells"][0]["text"]) for r in read_page(html).rows]
    assert rows == [(1, 1, "abc"), (2, 1, "b"), (1, 2, "d")]


def test_malformed_link_stays_as_written():
    assert read_page("<a href='http://[x'>y</a>", BASE).links[0]["url"] == "http://[x"


def test_literal_angle_bracket_stays_in_one_text_node():
    assert page_text("<p>a < b</p><p>c</p>") == "a < b c"


def test_date_before_other_characters(spark):
    urls = ["https://n.example/2019/mar/7?x=1", "https://n.example/2019/mar/17-title", "https://n.example/2019/mar/x"]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(date_from_url("url")).collect()]
    assert got == [datetime.date(2019, 3, 7), datetime.date(2019, 3, 17), None]
