"""Main text of web pages by two-pass block rules.

The first pass decides each text block by its length, the share of stop words
and the share of linked text.  Short or doubtful blocks stay open; the second
pass gives them the label of their nearest decided neighbours.

Elements that are no text by definition, such as menus, comments and adverts,
are left out before.  Names that are also used for the boxes of a layout, such
as ``widget``, count only where other text is left.  How many stop words a
block needs depends on the page: where the lists don't know its language,
length and links decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigroup.functions.html import LenientParser

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about after all also an and are as at be been but by can for from had has have he her his i if in into is it
    its more no not of on or our she so that the their them there they this to was we were what when which who will
    with would you aber als am auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer er es
    für hat ich ihr im ist mit nach nicht noch nur oder sein sich sie sind so über um und von vor war was wie wird zu
    zum zur au aux avec ce ces cette dans de du elle en est et il ils je la le les leur lui mais ne nous on ont ou par
    pas plus pour qu que qui sa se ses son sont sur un une vous al como con del el ella en ese esta este ha las lo los
    más me mi muy no nos o para pero por porque se si sin sobre son su sus también te todo un una y ya""".split()
)
BREAKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form frameset h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset(
    "audio button canvas datalist iframe math noscript object option script select style svg template textarea title video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NOISE_TAGS = frozenset("aside dialog footer menu nav".split())
NOISE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Words in a class or id that mark something other than the article.
NOISE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer gdpr nav navbar navigation newsletter pager pagination replies sidebar signup sponsor sponsored
    subscribe""".split()
)
# Words that mark the same, but are also names of boxes that hold the article.
DOUBTFUL_NAMES = frozenset(
    """banner copyright disclaimer login menu modal notice notices popup promo promotion recommended related share
    sharing social teaser toolbar widget""".split()
)
HEADER_NAMES = frozenset("header masthead topbar".split())
# Classes that say what an article is about, not what the element is.
TOPIC_CLASSES = ("category-", "tag-")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

SHORT, LONG = 70, 200
STOP_LOW, STOP_HIGH = 0.30, 0.32
MAX_LINKED, ALL_LINKED = 0.2, 0.8
WORD = re.compile(r"\w+")
# Chinese, Japanese and Korean say in one character what takes about three letters.
DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")


@dataclass
class Block:
    noise: int
    article: int  # 0 outside an article
    item: bool
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    size: int = 0
    words: int = 0
    stops: int = 0

    def measure(self) -> None:
        raw = "".join(self.parts)
        self.text = " ".join(raw.split())
        self.size = len(self.text) + 2 * len(DENSE.findall(self.text))
        words = WORD.findall(self.text.lower())
        self.words, self.stops = len(words), sum(w in STOP_WORDS for w in words)
        self.linked = self.linked / len(raw)


#: How surely an element is something other than the article.
TEXT, DOUBTFUL, NOISE = range(3)


class BlockReader(LenientParser):
    """Splits a page into text blocks; copes with tags that are never closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []  # tag, noise, article
        self.tags: Counter[str] = Counter()  # how often each tag is open
        self.unread = self.articles = 0
        self.link: int | None = None  # number of elements around the open link
        self.blocks: list[Block] = []
        self.new_block = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BREAKS:
            self.new_block = True
            if self.open and self.open[-1][0] == "p":
                self.tags["p"] -= 1
                self._cut(len(self.open) - 1)
            if tag == "li":
                self._close("li", "ul", "ol", "menu")
        if tag in VOID:
            if tag == "br":
                self.handle_data("\n")
            return
        if tag == "a":
            self.link = len(self.open) if any(k == "href" for k, _ in attrs) else None
            return
        _, noise, article = self.open[-1] if self.open else ("", TEXT, 0)
        self.tags[tag] += 1
        if tag in UNREAD:
            self.open.append((tag, NOISE, article))
            self.unread += 1
            return
        values = {k: v or "" for k, v in attrs}
        if tag in ("article", "main") or values.get("role") in ("article", "main"):
            self.articles += 1
            article = self.articles
        self.open.append((tag, max(noise, self._noise(tag, values, article)), article))

    @staticmethod
    def _noise(tag: str, values: dict[str, str], article: int) -> int:
        if tag in ("html", "body", "main"):
            return TEXT
        if tag in NOISE_TAGS or values.get("role", "").lower() in NOISE_ROLES or tag == "header" and not article:
            return NOISE
        if "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", ""):
            return NOISE
        given = [c for k in ("class", "id") for c in values.get(k, "").split() if not c.startswith(TOPIC_CLASSES)]
        names = {w.lower() for c in given for w in NAME_PARTS.findall(c)}
        if names & {"has", "with", "no"}:
            return TEXT
        if names & NOISE_NAMES or not article and names & HEADER_NAMES:
            return NOISE
        # Some sites put a whole page in one form.
        return DOUBTFUL if tag == "form" or names & DOUBTFUL_NAMES else TEXT

    def _cut(self, depth: int) -> None:
        """Close all elements from ``depth`` on, and a link that was opened in one of them."""
        del self.open[depth:]
        if self.link is not None and self.link > depth:
            self.link = None

    def _close(self, tag: str, *within: str) -> None:
        if not self.tags[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                closed = Counter(t for t, _, _ in self.open[i:])
                self.tags -= closed
                self.unread -= sum(n for t, n in closed.items() if t in UNREAD)
                self._cut(i)
                return
            if self.open[i][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
            return
        if tag in BREAKS:
            self.new_block = True
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.unread:
            return
        if self.new_block:
            if not data.strip():
                return
            _, noise, article = self.open[-1] if self.open else ("", TEXT, 0)
            self.blocks.append(Block(noise, article, self.tags["li"] > 0, any(self.tags[h] for h in HEADINGS)))
            self.new_block = False
        block = self.blocks[-1]
        block.parts.append(data)
        if self.link is not None:
            block.linked += len(data)


def first_pass(block: Block, usual: float) -> bool | None:
    """True for main text, False for anything else, None if the block alone can't tell.

    ``usual`` is the share of stop words in the page.  Where it is low, the
    lists don't fit the language, and less is asked of each block.
    """
    stops = block.stops / max(1, block.words)
    some = stops >= min(STOP_LOW, 0.7 * usual)
    if block.article:
        if block.linked > ALL_LINKED:
            return None if block.heading or block.size < SHORT and not block.item else False
        return True if block.size >= SHORT or stops >= STOP_LOW else None
    if block.linked > MAX_LINKED:
        return False
    if block.size < SHORT:
        return None
    if stops >= min(STOP_HIGH, 0.75 * usual) and block.size >= LONG:
        return True
    return None if some else False


def main_blocks(blocks: list[Block], noise: int) -> list[Block]:
    """Second pass: open blocks get the label of their nearest decided neighbours.

    Blocks of at least the given ``noise`` are left out.  The ends of an
    article count as main text, those of a page and of an article that has
    nothing but links as noise.  Between unlike neighbours a block in an
    article is kept, and one outside only if it is long enough to be a
    sentence.  Text in articles and text outside them don't mix: the longer
    of the two is the main text.
    """
    plain = [b for b in blocks if b.noise < noise and b.size >= SHORT and b.linked <= MAX_LINKED]
    usual = sum(b.stops for b in plain) / max(1, sum(b.words for b in plain))
    labels = [False if b.noise >= noise else first_pass(b, usual) for b in blocks]
    decided = {(b.article, label) for b, label in zip(blocks, labels) if b.noise < noise}
    ends = {at: at > 0 and ((at, True) in decided or (at, False) not in decided) for at in {b.article for b in blocks}}
    after: list[bool] = [False] * len(blocks)
    known = dict(ends)
    for i in range(len(blocks) - 1, -1, -1):
        at = blocks[i].article
        after[i] = known[at]
        if labels[i] is not None and not (at and blocks[i].noise >= noise):
            known[at] = labels[i]
    kept, before = {True: [], False: []}, dict(ends)
    for block, label, following in zip(blocks, labels, after):
        at = block.article
        if label is None:
            label = before[at] if before[at] == following else at > 0 or block.size >= SHORT
        elif not (at and block.noise >= noise):
            before[at] = label
        if label:
            kept[at > 0].append(block)
    inside, outside = (sum(b.size for b in kept[k]) for k in (True, False))
    return kept[inside >= outside]


def page_text(html: str | None) -> str:
    """The main text of a page, one line for each block; empty if there is none."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    for block in reader.blocks:
        block.measure()
    blocks = [b for b in reader.blocks if b.text]
    return "\n".join(b.text for b in main_blocks(blocks, DOUBTFUL) or main_blocks(blocks, NOISE))


def extract_page_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and its length ``n_chars`` to every row of ``pages``.

    ``pages`` needs ``html``, which is not returned; a null or empty page has
    an empty text.  Other columns named like the new ones are replaced.
    """
    keep = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(h.as_py()) for h in batch.column("html")]
            new = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *new], names=[*keep, "text", "n_chars"])

    columns = [F.col(f"`{c}`") for c in keep]
    schema = pages.select(*columns).schema.add("text", "string").add("n_chars", "long")
    return pages.select(*columns, "html").mapInArrow(extract, schema)
