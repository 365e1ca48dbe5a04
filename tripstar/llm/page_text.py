"""Main text of web pages, without what their site repeats.

Every element of a page is hashed with all that it contains. Spark counts on how many pages of a site each
hash occurs; elements that recur on many are the site's template and are deleted. What HTML itself or an
element's class declares to be navigation, advertising, forms or comments goes as well, which also cleans
sites of a few pages. Prose inside an article stays even if other pages repeat it; only lists of links
there can be template.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.staging import staged

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
NEVER_TEXT = frozenset("aside button dialog embed footer form head iframe menu nav noscript object script select style svg template textarea title".split())
MAIN = frozenset("article main".split())

#: Elements that a new one of the same group closes when their end tag is left out.
CLOSED_BY = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
BLOCKS_THAT_END_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())

#: Names in an element's class, id or role that say it is not part of the article.
NOT_ARTICLE = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu modal nav navbar navigation "
    "newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split())


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class _Open:
    """An element whose end has not come yet."""

    __slots__ = ("tag", "seen", "blocks", "hidden", "main", "aside", "muted", "chars", "linked")

    def __init__(self, tag: str, blocks: int, hidden: bool, main: bool, aside: bool = False, muted: bool = False):
        self.tag, self.blocks, self.hidden, self.main = tag, blocks, hidden, main
        self.aside = aside  # a name says that it is not part of the article
        self.muted = muted  # it is, or lies in, such an element inside a line
        self.seen, self.chars, self.linked = [tag], 0, 0


class PageReader(HTMLParser):
    """Reads one page: its text blocks, and hashes of the elements that may be template."""

    def __init__(self, template: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.template = template
        self.blocks: list[tuple[bool, str]] = []
        self.line: list[str] = []
        self.elements: dict[int, tuple[int, int]] = {}  # hash: its first text block, and the one after it
        self.stack = [_Open("", 0, False, False)]

    def read(self, html: str | None) -> PageReader:
        self.feed(html or "")
        self.close()
        while len(self.stack) > 1:
            self._end()
        self._flush()
        return self

    def text(self) -> str:
        """Blocks of the article if the page declares one, else all; a space between two."""
        main = [t for inside, t in self.blocks if inside and t]
        return " ".join(main or [t for _, t in self.blocks if t])

    def surroundings(self) -> dict[int, int]:
        """For each element a hash of the longest text block outside of it; for 0 one of the whole text."""
        def longer(a: str, b: str) -> str:
            return max(a, b, key=len)

        texts = [t for _, t in self.blocks]
        before = list(accumulate(texts, longer, initial=""))
        after = list(accumulate(reversed(texts), longer, initial=""))[::-1]
        return {0: _hash(" ".join(filter(None, texts)))} | {key: _hash(longer(before[a], after[b])) for key, (a, b) in self.elements.items()}

    def _flush(self) -> None:
        text = " ".join("".join(self.line).split())
        if text:
            self.blocks.append((self.stack[-1].main, text))
        self.line = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._flush()
        if tag in VOID:
            return
        closes = CLOSED_BY.get(tag, "").split() or (["p"] if tag in BLOCKS_THAT_END_P else [])
        if closes:
            self._close_open(closes)
        above = self.stack[-1]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split()
        aside = tag not in MAIN and tag not in ("html", "body") and not NOT_ARTICLE.isdisjoint(names)
        hidden = above.hidden or tag in NEVER_TEXT or (tag == "header" and not above.main)
        hidden = hidden or any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        if tag in MAIN and not hidden:
            for around in self.stack:  # what holds an article is no side matter, whatever its name
                around.aside = False
        muted = tag not in MAIN and (above.muted or (aside and tag in INLINE))
        self.stack.append(_Open(tag, len(self.blocks), hidden, above.main or tag in MAIN, aside, muted))

    def _close_open(self, tags: list[str]) -> None:
        """End an open element of these kinds, if nothing but inline elements lies inside it."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                while len(self.stack) > i:
                    self._end()
                return
            if self.stack[i].tag not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if any(x.tag == tag for x in self.stack[1:]):
            while self.stack[-1].tag != tag:
                self._end()
            self._end()

    def _end(self) -> None:
        done = self.stack[-1]
        if done.tag not in INLINE:
            self._flush()
        self.stack.pop()
        if done.aside and done.tag not in INLINE:  # emptied, as elements are known by the numbers of their blocks
            self.blocks[done.blocks:] = [(inside, "") for inside, _ in self.blocks[done.blocks:]]
        above = self.stack[-1]
        key = _hash("\x00".join(done.seen))
        above.seen.append(str(key))
        above.chars += done.chars
        above.linked += done.chars if done.tag == "a" else done.linked
        whole = done.tag in MAIN or done.tag in ("html", "body", "head")
        if done.tag in INLINE or whole or not done.chars or (done.main and 2 * done.linked < done.chars):
            return
        self.elements[key] = done.blocks, len(self.blocks)
        if key in self.template:
            del self.blocks[done.blocks:]

    def handle_data(self, data: str) -> None:
        at = self.stack[-1]
        if data.strip():
            at.seen.append(" ".join(data.split()))
            at.chars += len(data)
        if not at.hidden and not at.muted:
            self.line.append(data)


def host(url: Column) -> Column:
    """The host of an address in lower case; empty for null and malformed ones."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_templates(pages: DataFrame, least: int, share: float, url_column: str, html_column: str) -> DataFrame:
    """Per host, the hashes of elements that recur on at least `least` pages and a `share` of all pages.

    Pages count once for an element if the longest text block around it is the same: they are copies of
    one article. As each element recurs on
    a share of its site's pages, a site has no more of them than a page has elements, over that share.
    """
    schema = "host string, page long, element long"

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, pages_, found = [], [], []
            for name, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                around = PageReader().read(html).surroundings()
                hosts += [name] * len(around)
                pages_ += around.values()
                found += around.keys()
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(pages_, pa.int64()), pa.array(found, pa.int64())], names=["host", "page", "element"])

    seen = pages.select(host(F.col(url_column)).alias("host"), html_column).mapInArrow(elements, schema)
    counts = staged(seen.distinct().groupBy("host", "element").agg(F.count("*").alias("n")).filter(F.col("n") >= least), "elements")
    sites = counts.filter("element = 0").select("host", F.col("n").alias("pages"))
    often = counts.filter("element != 0").join(sites, "host").filter(F.col("n") >= share * F.col("pages"))
    return often.groupBy("host").agg(F.collect_list("element").alias("template"))


def extract_text(
    pages: DataFrame, least: int = 5, share: float = 0.05,
    id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
) -> DataFrame:
    """One row per page: its id, address, main `text` and `n_chars`, the text's length in characters.

    White space inside a block becomes one space, and one space divides blocks. Null, empty and all-markup
    pages have an empty text. Pages without an address form a site of their own. Repeated rows are read each.
    """
    schema = T.StructType([pages.schema[id_column], pages.schema[url_column], *T.StructType.fromDDL("text string, n_chars long")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            templates = map(frozenset, (t or () for t in batch.column(3).to_pylist()))
            texts = [PageReader(t).read(h).text() for h, t in zip(batch.column(2).to_pylist(), templates)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=schema.names)

    # Stored, so that Spark knows the size and sends the templates to the pages only if they are few.
    templates = staged(site_templates(pages, least, share, url_column, html_column), "templates")
    columns = (F.col(c).alias(name) for c, name in ((id_column, "id"), (url_column, "url"), (html_column, "html")))
    joined = pages.select(*columns, host(F.col(url_column)).alias("host")).join(templates, "host", "left")
    return joined.select("id", "url", "html", "template").mapInArrow(read, schema)
