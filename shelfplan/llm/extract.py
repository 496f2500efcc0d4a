"""Main text of web pages by the distribution of text over lines of blocks.

A page becomes a list of lines, one per block of the page, with markup stripped; menus,
adverts and footers are lines like any other.  The main text begins where the text within
a window of lines surges and ends where it dives to nothing.  Tags then sharpen what the
windows found: lines of menus, adverts and the like go, and an article that holds a surge
is taken from its first line to its last.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
SURGE = 80
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose text is no text of the page: code, controls and their labels.
_SILENT = frozenset(
    "audio button canvas datalist iframe label legend map noscript object script select style svg template textarea title video".split())
#: Elements beside the article.
_ASIDE = frozenset("aside dialog footer header menu nav".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in class, id or role that mark a part of the page as not the article.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promoted promotion related replies respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe toolbar widget".split())
#: A class that says what the page around the article has, or names the article's own heading.
_NO_MARK = re.compile(r"(has|no|with|without)[-_]|.*(article|entry|post|story)[-_]*header")
_UNSEEN = re.compile(r"(display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_WORDS = re.compile(r"[a-z]+")
_TAG = re.compile(r"</?[a-zA-Z]")


@dataclass
class _Line:
    text: str
    length: int  # 0 if most of it is links
    article: int  # number of the article around it, 0 if none
    aside: bool
    form: int  # number of the form around it, 0 if none


class _Part:
    """An element whose end tag is awaited, whatever stands inside."""

    def __init__(self) -> None:
        self.tag, self.depth = "", 0

    def begin(self, tag: str) -> None:
        self.tag, self.depth = tag, 1

    def step(self, tag: str, by: int) -> None:
        self.depth += by * (tag == self.tag)
        if self.depth == 0:
            self.tag = ""


def _marked(attrs: list[tuple[str, str | None]]) -> bool:
    names = [n for name, value in attrs if name in ("class", "id", "role") for n in (value or "").lower().split()]
    return any(_MARKS.intersection(_WORDS.findall(n)) for n in names if not _NO_MARK.match(n))


def _unseen(attrs: list[tuple[str, str | None]]) -> bool:
    return any(name == "hidden" or (name, value) == ("aria-hidden", "true") or (name == "style" and _UNSEEN.search(value or ""))
               for name, value in attrs)


class _Lines(HTMLParser):
    """Collects a line for each block of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.text: list[str] = []
        self.links = self.in_link = 0
        self.inside = self.articles = 0
        self.form = self.forms = 0
        self.page_forms: set[int] = set()  # forms around a whole page
        self.silent, self.aside = _Part(), _Part()
        self.block = ""

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            linked = 2 * self.links > len(text) and self.block != "h1"
            self.lines.append(_Line(text, 0 if linked else len(text), self.inside and self.articles, bool(self.aside.tag), self.form))
        self.text, self.links, self.block = [], 0, ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        article = tag in ("article", "main")
        if article and self.aside.tag != "aside" and "comment" not in str(attrs):  # a menu or control that was never closed
            self.end_line()
            self.silent, self.aside = _Part(), _Part()
        if self.silent.tag:
            self.silent.step(tag, 1)
            return
        if tag in _BLOCKS:
            self.end_line()
            self.block = tag
        if tag in _VOID:
            self.text.append(" " if tag == "br" else "")
            return
        whole = article or tag in ("body", "html")
        if tag in _SILENT or (not whole and _unseen(attrs)):
            self.silent.begin(tag)
            return
        if self.aside.tag:
            self.aside.step(tag, 1)
        elif (tag in _ASIDE and not (tag == "header" and self.inside)) or (not whole and tag != "header" and _marked(attrs)):
            self.end_line()
            self.aside.begin(tag)
        elif article:
            self.articles += self.inside == 0
            self.inside += 1
        if tag == "form":
            self.forms += 1
            self.form = self.forms
        elif (article or tag == "h1") and not self.aside.tag:
            self.page_forms.add(self.form)
        elif tag == "a":
            self.in_link = 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.silent.tag:
            self.silent.step(tag, -1)
            return
        if tag in _BLOCKS or tag == self.aside.tag:
            self.end_line()
        if tag == "form":
            self.form = 0
        elif tag == "a":
            self.in_link = 0
        if self.aside.tag:
            self.aside.step(tag, -1)
        elif tag in ("article", "main"):
            self.inside = max(0, self.inside - 1)

    def handle_data(self, data: str) -> None:
        if not self.silent.tag:
            self.text.append(data)
            self.links += self.in_link * len(data.strip())


def text_spans(lengths: list[int], surge: int) -> list[tuple[int, int]]:
    """Spans of lines from a surge of text to the next dive.

    The text of a window is the sum over its first line and those after it.  A span
    begins at a line with text whose window has at least ``surge`` characters, or as
    many as the fullest window if that has fewer, and ends before a window without any.
    """
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]
    surge = min(surge, max(sums, default=0))
    spans, start = [], None
    for i, total in enumerate(sums):
        if start is None and lengths[i] and total >= surge:
            start = i
        elif start is not None and total == 0:
            spans.append((start, i))
            start = None
    return spans + ([(start, len(lengths))] if start is not None else [])


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, joined by a blank line; empty if there is none.

    If all surges are menus, adverts and the like, they are looked for again without
    those.  A page of nothing but links is taken whole.  The text of a form counts only
    if the form is around a whole page, that is, around an article or a main heading.
    """
    html = html or ""
    for mark, end in (("<!--", "-->"), ("<", ">")):  # a page may be cut off inside a comment or a tag
        at = html.rfind(mark)
        if at >= 0 and html.find(end, at) < 0 and (mark != "<" or _TAG.match(html, at)):
            html = html[:at]
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.lines
    own = [not line.aside and (line.form == 0 or line.form in parser.page_forms) for line in lines]
    found: list[int] = []
    for lengths in ([line.length for line in lines], [line.length * mine for line, mine in zip(lines, own)]):
        found = found or [i for start, end in text_spans(lengths, SURGE) for i in range(start, end) if own[i]]
    articles = {lines[i].article for i in found} - {0}
    if articles:
        found = [i for i, line in enumerate(lines) if own[i] and line.article in articles]
    return "\n\n".join(lines[i].text for i in found or range(len(lines)) if own[i])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``; a null html gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(h.as_py()) for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), text], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(run, "page_id long, url string, text string")
