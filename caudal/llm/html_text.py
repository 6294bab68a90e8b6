"""Extract the main text of web pages with templates deduced from pages of one host.

Pages of a host come from a template that is filled in anew for each. Its tokens, elements
and texts in their places, can be told by how often each occurs on which page: tokens with
the same occurrences form a class, such as a box with its heading. A class is valid where it
is nested, that is, where an element of the class encloses the text. Valid classes lie in one
another by their elements and make up the template. All other texts are slots that the page
filled in, and these are its text.

Pages with the same content under several addresses count as one page, so that an article
doesn't become template by being copied. Markup decides only where its meaning is certain:
an article's plain paragraphs are content, and menus, adverts, forms, notices and reader
comments are not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.session import materialize

# Different pages of a host on which a token must occur before it can belong to the template.
MIN_PAGES = 3
# Pages that are handed back to Spark at once.
BATCH = 200

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("script style noscript template title svg iframe object select textarea button canvas audio video "
                   "annotation annotation-xml".split())
# Elements before which an open paragraph ends.
AFTER_PARAGRAPH = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
                            "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split())
# Elements that start and end a block of text; all others, known or not, stand in a line.
BLOCKS = AFTER_PARAGRAPH | frozenset("body caption dd dt head html legend li option tbody td tfoot th thead title tr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
OTHER_PURPOSE = frozenset("nav footer aside form menu dialog search".split())
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search form menu menubar dialog alertdialog".split())
CONTENT = frozenset(("article", "main"))
# An element has another purpose if one of its names consists of these words, with or without words of layout.
PURPOSES = frozenset("ad ads advert adverts advertisement advertisements advertising adsense sponsor sponsored promo banner cookie cookies "
                     "consent gdpr notice notices popup modal sidebar menu submenu nav navbar navigation breadcrumb breadcrumbs footer "
                     "comment comments reply replies disqus newsletter subscribe signup login".split())
PAGE_HEADERS = frozenset("header masthead topbar".split())
LAYOUT = frozenset("site page main top bottom left right primary secondary global list area box bar block container wrapper wrap "
                   "inner outer section widget slot unit item thread form links 0".split())
# An open element that the start of another one ends, up to the given enclosing elements.
ENDED_BY = {"p": AFTER_PARAGRAPH, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table td th div section article main blockquote body".split())


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - 2**63


def _names_say(marks: list[str], purposes: frozenset[str]) -> bool:
    """Whether a class or id names one of the purposes and nothing but layout beside it.

    So ``sidebar-left`` is a sidebar, but ``no-sidebar`` and ``comments-open`` say something
    about another element.
    """
    for name in marks:
        words = set(filter(None, re.split(r"[-_]+", name)))
        if words & purposes and words <= purposes | LAYOUT:
            return True
    return False


class Element(NamedTuple):
    """An open element, with what it and those around it say about the text inside."""

    tag: str
    place: int  # a hash of the path to it
    unseen: bool = False
    content: bool = False  # inside an article or main element
    other: bool = False  # inside an element with another purpose
    named: bool = False  # its path below the article has a class or id


class Block(NamedTuple):
    """A stretch of text between block elements."""

    text: str
    inside: Element
    around: tuple[int, ...]  # places of the page and the enclosing block elements

    @property
    def fixed(self) -> bool:
        """Whether the markup alone says that this is content."""
        return self.inside.content and not self.inside.named

    @property
    def token(self) -> int:
        """A hash of the text in its place."""
        return _hash(f"{self.around[-1]} {self.text}")


PAGE = Element("", 0)


class _Page(HTMLParser):
    """Collects the blocks of a page, whatever the state of its markup."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._open: list[Element] = []
        self._parts: list[str] = []
        self.blocks: list[Block] = []
        self.elements = Counter([PAGE.place])  # block elements by place

    def flush(self) -> None:
        text = " ".join("".join(self._parts).split())
        self._parts = []
        if text:
            around = [PAGE, *(e for e in self._open if e.tag in BLOCKS)]
            self.blocks.append(Block(text, around[-1], tuple(e.place for e in around)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self._parts.append(" ")
            if tag == "hr":
                self.flush()
            return
        if tag in BLOCKS:
            self.flush()
            for i in range(len(self._open) - 1, -1, -1):
                name = self._open[i].tag
                if tag in ENDED_BY.get(name, ()):
                    del self._open[i:]
                    break
                if name in SCOPES:
                    break
        up = self._open[-1] if self._open else PAGE
        if tag not in BLOCKS:  # the text in a line belongs to the block around it
            self._open.append(up._replace(tag=tag, unseen=up.unseen or tag in UNSEEN))
            return
        said = {k: re.sub(r"\d+", "0", re.sub(r"([a-z])([A-Z])", r"\1-\2", v)).lower().split()
                for k, v in attrs if v and k in ("class", "id", "role")}
        marks = said.get("class", []) + said.get("id", [])
        place = _hash(" ".join([str(up.place), tag, *marks]))
        other = tag in OTHER_PURPOSE or bool(OTHER_ROLES.intersection(said.get("role", ())))
        if tag not in ("html", "body", "main", *HEADINGS):
            other = other or _names_say(marks, PURPOSES)
            other = other or (not up.content and (tag == "header" or _names_say(marks, PAGE_HEADERS)))
        self.elements[place] += 1
        self._open.append(Element(tag, place, up.unseen or tag in UNSEEN, up.content or tag in CONTENT, up.other or other,
                                  up.content and (up.named or bool(marks))))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i].tag == tag:
                del self._open[i:]
                break
            if tag not in BLOCKS and tag not in UNSEEN and self._open[i].tag in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1].unseen):
            self._parts.append(data)


def page_blocks(html: str | None) -> tuple[list[Block], Counter[int]]:
    """Blocks of a page that may be main text, in order, and how often each element occurs.

    Where an article or main element holds text, only that counts.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.flush()
    blocks = [b for b in page.blocks if not b.inside.other]
    return [b for b in blocks if b.inside.content] or blocks, page.elements


# Blocks as texts and tokens (null: content by its markup), and what the template is deduced from: every
# token of the page with its occurrences and, for a text, the places of the elements around it.
_MARK = pa.struct([("token", pa.int64()), ("times", pa.int32()), ("around", pa.list_(pa.int64()))])
_PARSED = {"content": pa.int64(), "texts": pa.list_(pa.string()), "tokens": pa.list_(pa.int64()), "marks": pa.list_(_MARK)}
_PARSED_SQL = "content long, texts array<string>, tokens array<long>, marks array<struct<token: long, times: int, around: array<long>>>"


def _parsed(html: str | None) -> tuple[int, list[str], list[int | None], list[dict]]:
    blocks, elements = page_blocks(html)
    tokens = [None if b.fixed else b.token for b in blocks]
    around = {t: b.around for t, b in zip(tokens, blocks) if t is not None}
    times = Counter(t for t in tokens if t is not None)
    marks = [{"token": t, "times": n, "around": []} for t, n in elements.items()]
    marks += [{"token": t, "times": n, "around": around[t]} for t, n in times.items()]
    return _hash("\n".join(sorted({b.text for b in blocks}))), [b.text for b in blocks], tokens, marks


def parse_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, host`` of each page with its blocks and the tokens in them."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                columns = zip(*(_parsed(html.as_py()) for html in batch.column("html")))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), *(pa.array(c, t) for c, t in zip(columns, _PARSED.values()))],
                    names=[*kept, *_PARSED])

    kept = ["page_id", "url", "host"]
    types = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in kept)
    return pages.select(*kept, "html").mapInArrow(parse, f"{types}, {_PARSED_SQL}")


def host_templates(parsed: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host, token``: the texts of each host's template.

    The occurrences of a token over all pages are summed up as one hash, so no task gathers
    the pages of a host. A text belongs to the template when an element around it occurs
    on the same pages, as often on each.
    """
    different = parsed.where("host is not null").groupBy("host", "content").agg(F.min("marks").alias("marks"))
    counts = (different.select("host", "content", F.inline("marks"))
              .groupBy("host", "token")
              .agg(F.count("*").alias("pages"), F.bit_xor(F.xxhash64("content", "times")).alias("occurrences"),
                   F.max("around").alias("around"))
              .where(F.col("pages") >= min_pages))
    counts = materialize(counts, "template-tokens")
    same = ["host", "element", "pages", "occurrences"]
    elements = counts.where(F.size("around") == 0).withColumnRenamed("token", "element").select(*same)
    texts = counts.select("host", "token", "pages", "occurrences", F.explode("around").alias("element"))
    return texts.join(elements, same).select("host", "token").distinct()


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of each page, a row per row of ``pages``.

    Blocks are joined by an empty line. A null or empty page has an empty text; a page
    without a host in its url has no template and goes by its markup alone, as do those of a
    host with fewer than ``min_pages`` different pages. Other columns are not read.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    parsed = materialize(parse_pages(pages.withColumn("host", F.nullif(host, F.lit("")))), "page-blocks")
    template = materialize(host_templates(parsed, min_pages), "template-texts")
    # template texts by page content: they are few, however many a host has
    found = (parsed.select("host", "content", F.explode("tokens").alias("token")).join(template, ["host", "token"])
             .groupBy("host", "content").agg(F.collect_set("token").alias("template")))
    found = materialize(found, "page-templates")
    slots = F.filter(F.arrays_zip("texts", "tokens"), lambda b: b["tokens"].isNull() | ~F.array_contains("template", b["tokens"]))
    texts = F.when(F.col("template").isNull(), F.col("texts")).otherwise(slots["texts"])
    return (parsed.join(found, ["host", "content"], "left")
            .select("page_id", "url", F.array_join(texts, "\n\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
