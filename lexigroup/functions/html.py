"""A lenient one-pass reader of listing and proceedings pages.

Pages are often not well-formed (unclosed cells and paragraphs, a ``</p>``
inside a script), so they are read as a stream of start tags, end tags and
text with the standard library's ``html.parser``, which decodes character
entities and treats script and style content as text of those elements.
This is the per-row helper used inside Arrow-batched Spark tasks.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

HEADINGS = {"h1", "h2", "h3", "h4"}
# Tags whose start or end closes an open paragraph.
_CLOSES_P = {
    "p", "div", "table", "ul", "ol", "li", "h1", "h2", "h3", "h4", "h5", "h6", "section", "article",
    "blockquote", "pre", "form", "hr", "header", "footer", "body", "html", "td", "th", "tr",
}


def resolve(base_url: str, href: str) -> str:
    """The absolute address of a link; one that can't be parsed stays as written."""
    try:
        return urljoin(base_url, href)
    except ValueError:
        return href


class LenientParser(HTMLParser):
    """The standard parser, which also gets over declarations that it doesn't know.

    It looks only once for the end of a comment that has none.
    """

    _comment_open = False

    def feed(self, data: str) -> None:
        self._comment_open = False
        super().feed(data)

    def parse_comment(self, i: int, report: int = 1) -> int:
        found = -1 if self._comment_open else super().parse_comment(i, report)
        self._comment_open = found < 0
        return found

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # such as <![foo[x]]> or <![ endif]>
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else -1


# Elements that have no content, and those that the start of a tag closes: (tags, up to one of these).
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}


class Scope:
    """Knows whether a reader is inside an element with a given tag or class, at any depth.

    A paragraph ends at its end tag or the next paragraph; any other element
    ends at its own end tag or with the element around it.
    """

    def __init__(self, name: str | None):
        self.name = name
        self._open: list[tuple[str, bool]] = []
        self._matches = 0
        self._tags: dict[str, int] = {}
        self._paragraph = False

    def __bool__(self) -> bool:
        return self.name is None or self._paragraph or self._matches > 0

    def start(self, tag: str, attrs: dict[str, str | None]) -> None:
        if self.name is None or tag in _EMPTY:
            return
        match = tag == self.name or self.name in (attrs.get("class") or "").split()
        if tag == "p":
            self._paragraph = match
            return
        if tag in _CLOSED_BY:
            self._close(*_CLOSED_BY[tag])
        self._open.append((tag, match))
        self._matches += match
        self._tags[tag] = self._tags.get(tag, 0) + 1

    def end(self, tag: str) -> None:
        if tag == "p":
            self._paragraph = False
        else:
            self._close({tag}, set())

    def _close(self, tags: set[str], within: set[str]) -> None:
        if not any(self._tags.get(t) for t in tags):
            return
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] in within:
                return
            if self._open[i][0] in tags:
                for tag, match in self._open[i:]:
                    self._matches -= match
                    self._tags[tag] -= 1
                del self._open[i:]
                return


class ArticleReader(LenientParser):
    """Title, paragraphs and links of a news page.

    ``links`` has the (href, text) of the anchors inside an element with the
    tag or class ``parent``.  A paragraph ends at its end tag or the next
    paragraph.  The content of scripts and styles is no text.
    """

    def __init__(self, parent: str | None = "p"):
        super().__init__(convert_charrefs=True)
        self.scope = Scope(parent)
        self.title: str | None = None
        self.paragraphs: list[str] = []
        self.links: list[tuple[str, str]] = []
        self._texts: dict[str, list[str]] = {}
        self._href: str | None = None
        self._unread = 0

    def _finish(self, tag: str) -> None:
        if tag not in self._texts:
            return
        text = "".join(self._texts.pop(tag)).strip()
        if tag == "p":
            self.paragraphs.append(text)
        elif tag == "h1":
            self.title = text
        elif self._href is not None:
            self.links.append((self._href, text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        values = dict(reversed(attrs))  # the first of repeated attributes counts
        if tag in ("script", "style"):
            self._unread += 1
        self.scope.start(tag, values)
        if tag in ("p", "a"):
            self._finish(tag)
            self._texts[tag] = []
        if tag == "h1" and self.title is None and "h1" not in self._texts:
            self._texts[tag] = []
        if tag == "a":
            self._href = values.get("href") if self.scope else None

    def handle_endtag(self, tag: str) -> None:
        if tag in ("script", "style"):
            self._unread = max(0, self._unread - 1)
        self._finish(tag)
        self.scope.end(tag)

    def handle_data(self, data: str) -> None:
        if not self._unread:
            for parts in self._texts.values():
                parts.append(data)


def read_article(html: str | None, parent: str | None = "p") -> ArticleReader:
    reader = ArticleReader(parent)
    reader.feed(html or "")
    reader.close()
    for tag in ("a", "p", "h1"):
        reader._finish(tag)
    return reader


class PageReader(LenientParser):
    """Collects anchors, table rows, headings, paragraphs and text nodes."""

    def __init__(self, base_url: str | None = None, parent: str | None = None):
        super().__init__(convert_charrefs=True)
        self.base_url = base_url or ""
        self.scope = Scope(parent)
        self.texts: list[str] = []
        self.script_texts: list[bool] = []
        self.links: list[dict] = []
        self.rows: list[dict] = []
        self.h1: str | None = None
        self.paragraphs: list[str] = []
        self._stack_script = 0
        self._anchor: dict | None = None
        self._heading: list[str] | None = None
        self._heading_tag: str | None = None
        self._last_heading: str | None = None
        self._h1_parts: list[str] | None = None
        self._p: list[str] | None = None
        self._tables = 0
        self._table_no = 0
        self._row_no = 0
        self._row: dict | None = None
        self._cell: dict | None = None
        self._outer: list[tuple] = []
        self._in_text = False

    # -- helpers
    def _close_anchor(self):
        if self._anchor is not None:
            a = self._anchor
            a["text"] = "".join(a.pop("_parts")).strip()
            self.links.append(a)
            self._anchor = None

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            c = self._cell
            text = "".join(t for t, _ in c["parts"]).strip()
            self._row["cells"].append({"text": text, "strong": c["strong"], "links": c["links"]})
            self._row["parts"].append(c["parts"])
            self._row["header"] &= c["header"] or c["strong"]
        self._cell = None

    def _close_row(self):
        self._close_cell()
        self._row = None

    def _close_p(self):
        if self._p is not None:
            self.paragraphs.append("".join(self._p).strip())
            self._p = None

    # -- parser events
    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        self._in_text = False
        self.scope.start(tag, attrs)
        if tag in ("script", "style"):
            self._stack_script += 1
        if tag in _CLOSES_P:
            self._close_p()
        if tag == "p":
            self._p = []
        if tag == "a":
            self._close_anchor()
            href = attrs.get("href")
            if href is not None:
                self._anchor = {
                    "pos": len(self.links) + 1,
                    "inside": bool(self.scope),
                    "href": href,
                    "url": resolve(self.base_url, href),
                    "section": self._last_heading,
                    "_parts": [],
                }
                if self._cell is not None:
                    self._cell["links"].append(href)
                    self._row["urls"].append(self._anchor["url"])
        if tag in HEADINGS:
            self._heading = []
            self._heading_tag = tag
            if tag == "h1" and self.h1 is None:
                self._h1_parts = []
        if tag == "table":
            self._outer.append((self._table_no, self._row_no, self._row, self._cell))
            self._tables += 1
            self._table_no, self._row_no, self._row, self._cell = self._tables, 0, None, None
        if tag == "tr" and self._outer:
            self._close_row()
            self._row_no += 1
            self._row = {
                "table_no": self._table_no, "row_no": self._row_no, "cells": [], "urls": [], "parts": [], "header": True,
            }
            self.rows.append(self._row)
        if tag in ("td", "th") and self._row is not None:
            self._close_cell()
            self._cell = {"parts": [], "strong": False, "links": [], "header": tag == "th"}
        if tag in ("strong", "b") and self._cell is not None:
            self._cell["strong"] = True

    def handle_endtag(self, tag):
        self._in_text = False
        self.scope.end(tag)
        if tag in ("script", "style"):
            self._stack_script = max(0, self._stack_script - 1)
        if tag in _CLOSES_P:
            self._close_p()
        if tag == "a":
            self._close_anchor()
        if tag in HEADINGS and self._heading is not None:
            self._last_heading = "".join(self._heading).strip()
            self._heading = None
            if self._h1_parts is not None:
                self.h1 = "".join(self._h1_parts).strip()
                self._h1_parts = None
        if tag in ("td", "th"):
            self._close_cell()
        if tag == "tr":
            self._close_row()
        if tag == "table" and self._outer:
            self._close_row()
            self._table_no, self._row_no, self._row, self._cell = self._outer.pop()

    def handle_comment(self, data):
        self._in_text = False

    def handle_data(self, data):
        if self._in_text:
            self.texts[-1] += data  # a literal "<" splits what is one text node
        else:
            self.texts.append(data)
            self.script_texts.append(self._stack_script > 0)
            self._in_text = True
        if self._anchor is not None:
            self._anchor["_parts"].append(data)
        if self._heading is not None:
            self._heading.append(data)
        if self._h1_parts is not None:
            self._h1_parts.append(data)
        if self._p is not None and self._stack_script == 0:
            self._p.append(data)
        link = self._anchor["pos"] if self._anchor is not None else 0
        for cell in [self._cell, *(outer[3] for outer in self._outer)]:
            if cell is not None:
                cell["parts"].append((data, link))

    def finish(self) -> "PageReader":
        self.close()
        self._close_anchor()
        self._close_row()
        while self._outer:
            self._table_no, self._row_no, self._row, self._cell = self._outer.pop()
            self._close_row()
        self._close_p()
        if self._h1_parts is not None:
            self.h1 = "".join(self._h1_parts).strip()
        return self


def read_page(html: str | None, base_url: str | None = None, parent: str | None = None) -> PageReader:
    reader = PageReader(base_url, parent)
    reader.feed(html or "")
    return reader.finish()


def page_text(html: str | None, drop_scripts: bool = False) -> str:
    """All text nodes in document order joined with one space."""
    r = read_page(html)
    parts = [t for t, s in zip(r.texts, r.script_texts) if not (drop_scripts and s)]
    return " ".join(parts)
